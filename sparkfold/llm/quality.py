"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Four statistics of a text are turned into a vector of shares. For every language
and source the centre and spread of ordinary documents are estimated by the
minimum covariance determinant: from several starts, mean and covariance are
taken again and again over the most central part of the group, and the start that
ends with the smallest determinant wins. The fewer documents a group has, the more
its estimate leans on that of its language. Documents far from the centre, measured
by that covariance, are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.storage import stored

SPACE = r"[ \t\n\x0B\f\r]+"
FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words")
# Spread added to each feature, so that a group where a share is always zero does not reject its first exception.
FLOORS = (0.08, 0.06, 0.12, 0.12)


def text_statistics(docs: DataFrame, text_col: str = "text", window: int = 5) -> DataFrame:
    """Replace the text by its statistics.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_lines`` and ``n_dup_lines``, lines with a word and those equal to an
    earlier one; ``n_repeat_words``, words inside runs of ``window`` words that
    occur more than once. A null text has none of them.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    names = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(*kept, text.alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^ \t\x0B\f\r]"))
    rows = rows.select(*(f"`{c}`" for c in names), F.array_remove(F.split("_text", SPACE), "").alias("_words"), lines.alias("_lines"),
                       F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    rows = rows.select(
        *(f"`{c}`" for c in names), "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda x: F.xxhash64(x)).alias("_hashes"))
    # Runs of 1, 2, 4 ... words are hashed from two shorter ones, up to the window.
    tail = lambda column, skip: F.slice(column, skip + 1, F.greatest(F.lit(1), F.size(column)))
    both = lambda a, b: F.xxhash64(a, b)
    rows, length = rows.withColumn("_runs", F.col("_hashes")), 1
    while length < window:
        step = min(length, window - length)
        other = "_runs" if step == length else "_hashes"
        if other == "_hashes":
            step = 1
        rows = rows.withColumn("_runs", F.zip_with("_runs", tail(F.col(other), length), both))
        length += step
    whole = F.slice("_runs", 1, F.greatest(F.lit(0), F.size("_runs") - window + 1))
    rows = rows.withColumn("_runs", whole).drop("_hashes")
    # Only texts with a repeated run sort theirs to find which words it covers.
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.sort_array(
        F.transform("_runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))))
    same = lambda x, i: (x["run"] == F.get("_sorted", i - 1)["run"]) | (x["run"] == F.get("_sorted", i + 1)["run"])
    rows = rows.withColumn("_at", F.sort_array(F.transform(F.filter("_sorted", lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"])))
    covered = F.aggregate("_at", F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n")), lambda a, x: F.struct(
        x.alias("last"), (a["n"] + F.least(F.lit(window), x - a["last"])).alias("n")), lambda a: a["n"])
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_runs", "_sorted", "_at")


def feature_columns() -> list[Column]:
    """Shares of the statistics, smoothed so that short texts are not extreme by chance."""
    share = lambda part, whole, more: F.sqrt(F.col(part) / (F.col(whole) + more))
    return [F.log((F.col("word_chars") + 150) / (F.col("n_words") + 30)).alias("word_length"),
            share("n_symbols", "word_chars", 100).alias("symbols"),
            share("n_dup_lines", "n_lines", 5).alias("repeated_lines"),
            share("n_repeat_words", "n_words", 30).alias("repeated_words")]


def with_factor(rows: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l*`` of the covariance ``c*`` of each row."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            rows = rows.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    return rows


def with_distance(rows: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the centre ``m*``, by forward substitution."""
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"z{k}")
        rows = rows.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    solved = [f"z{i}" for i in range(len(FEATURES))]
    return rows.withColumn("distance", F.expr(" + ".join(f"{z} * {z}" for z in solved))).drop(*solved)


def robust_shapes(rows: DataFrame, share: float = 0.75, steps: int = 3) -> DataFrame:
    """Per ``group`` the centre ``m*`` and covariance ``c*`` of its most central documents."""
    size = range(len(FEATURES))
    keys = ["group", "start"]
    centre = [f"m{i}" for i in size]
    spread = [f"c{i}{j}" for i in size for j in range(i + 1)]
    factor = [f"l{i}{j}" for i in size for j in range(i + 1)]
    quarters = rows.groupBy("group").agg(*(F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, c in enumerate(FEATURES)))
    # Two starts: around the medians, and around the lower quartiles, where shares of defects are small.
    quarters = quarters.withColumn("start", F.explode(F.array(F.lit(1), F.lit(0))))
    for i in size:
        quarters = quarters.withColumn(f"m{i}", F.get(f"q{i}", F.col("start")))
        for j in range(i + 1):
            width = (F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.35
            quarters = quarters.withColumn(f"c{i}{j}", width * width + FLOORS[i] ** 2 if i == j else F.lit(0.0))
    # A few numbers per group; writing them keeps each step from repeating the ones before.
    shapes = stored(with_factor(quarters).select(*keys, *centre, *spread, *factor), "shapes")
    for _ in range(steps):
        far = with_distance(rows.join(shapes, "group")).select(*keys, *FEATURES, "distance")
        limit = stored(far.groupBy(*keys).agg(F.percentile_approx("distance", share, 1000).alias("limit")), "limits")
        moments = far.join(limit, keys).filter("distance <= limit").groupBy(*keys).agg(
            *(F.avg(c).alias(f"m{i}") for i, c in enumerate(FEATURES)),
            *((F.covar_pop(FEATURES[i], FEATURES[j]) + (FLOORS[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for i in size for j in range(i + 1)))
        shapes = stored(with_factor(moments).select(*keys, *centre, *spread, *factor), "shapes")
    volume = F.expr(" + ".join(f"ln(l{i}{i})" for i in size))
    return (shapes.groupBy("group").agg(F.min(F.struct(volume.alias("volume"), "start", *centre, *spread)).alias("best"))
            .select("group", *(F.col(f"best.{c}").alias(c) for c in [*centre, *spread])))


def shrunk_shapes(sizes: DataFrame, shapes: DataFrame, prior: int) -> DataFrame:
    """Per ``group`` of ``sizes`` a centre ``m*`` and covariance factor ``l*`` that also lean on its ``language``.

    A group of n documents has the weight ``n / (n + prior)`` against its language.
    The covariance is that of the mixture, so a small group with a style of its own
    is not rejected as a whole. A language keeps its own centre however small it is;
    as its spread is then uncertain, a share of the usual spread within languages is
    added to it.
    """
    size = range(len(FEATURES))
    centre = [f"m{i}" for i in size]
    spread = [f"c{i}{j}" for i in size for j in range(i + 1)]
    renamed = lambda tag: shapes.select(F.col("group").alias(f"{tag}_group"), *(F.col(c).alias(f"{tag}_{c}") for c in [*centre, *spread]))
    languages = sizes.groupBy("language").agg(F.sum("n").alias("all_n")).join(renamed("all"), F.col("language") == F.col("all_group"))
    usual = languages.agg(*((F.sum(F.col("all_n") * F.col(f"all_{c}")) / F.sum("all_n")).alias(f"usual_{c}") for c in spread))
    rows = (sizes.join(languages.drop("all_group"), "language").crossJoin(F.broadcast(usual))
            .join(renamed("own"), F.col("group") == F.col("own_group"), "left"))
    own, fresh = F.col("n") / (F.col("n") + prior), prior / (F.col("all_n") + prior)
    # A group without usable documents has no estimate, and no weight.
    apart = [F.coalesce(F.col(f"own_m{i}") - F.col(f"all_m{i}"), F.lit(0.0)) for i in size]
    mixed = [(F.col(f"all_m{i}") + own * apart[i]).alias(f"m{i}") for i in size]
    for i in size:
        for j in range(i + 1):
            wide = F.col(f"all_c{i}{j}") + fresh * F.col(f"usual_c{i}{j}")
            mixed.append((wide + own * (F.coalesce(F.col(f"own_c{i}{j}"), wide) - wide) + own * (1 - own) * apart[i] * apart[j]).alias(f"c{i}{j}"))
    return with_factor(rows.select("group", *mixed)).drop(*spread)


# What a verdict adds to each document.
RESULTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  limit: float = 23.5, min_words: int = 10, max_repeated: int = 20, prior: int = 50) -> DataFrame:
    """Replace each text by its statistics and a verdict.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeated`` percent of words in repeated runs. ``kept`` is false for these
    and for texts whose squared distance from the centre of their language and
    source exceeds ``limit`` (the 0.9999 quantile for four normal features). The estimate
    of a group with ``prior`` documents is half its own and half that of its
    language. Null languages and sources are values of their own. Only documents that
    meet the fixed limits shape the estimates. Older columns of the result names are replaced.
    """
    docs = docs.drop(*RESULTS)
    rows = text_statistics(docs, text_col)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    # Numbers only, a few bytes per document, read once per step.
    rows = stored(rows.select("*", failed.alias("base_failed"), *feature_columns()), "text-statistics")
    pair = [F.col(f"`{c}`") for c in (lang_col, source_col)]
    named = [F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("")) for c in pair]
    rows = rows.withColumn("language", F.xxhash64(named[0])).withColumn("group", F.xxhash64(*named))
    sizes = stored(rows.groupBy("language", "group").agg(F.count_if(~F.col("base_failed")).alias("n")), "group-sizes")
    # Each document counts for its group and for its language.
    both = rows.filter("NOT base_failed").select(F.explode(F.array("group", "language")).alias("group"), *FEATURES)
    shapes = stored(shrunk_shapes(sizes, stored(robust_shapes(both), "shapes"), prior), "shapes")
    judged = with_distance(rows.join(shapes, "group", "left"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)
    names = [c for c in docs.columns if c != text_col]
    return judged.select(*(f"`{c}`" for c in names), *RESULTS[:6], kept.alias("kept"), "distance")
