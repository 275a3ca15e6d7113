"""Chat transcripts as training windows within a token budget.

A conversation is cut between turns by the prefix sums of its turns' tokens. Every
window starts with the system turn and a limited stretch of earlier turns, so that
no reply lacks its context; repeated turns are never training targets, so every
reply is learned once.

The template marks a turn as ``<turn ROLE>TEXT</turn>``. Inside roles and texts a
backslash is written ``\\b``, ``<`` is ``\\l`` and ``>`` is ``\\g``, so no text can
forge a mark and the original comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    for character, code in (("\\", "\\b"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(character), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for code, character in (("\\l", "<"), ("\\g", ">"), ("\\b", "\\")):
        text = F.replace(text, F.lit(code), F.lit(character))
    return text


def turn_tokens(text: Column) -> Column:
    """Estimated tokens of a turn: a quarter of its bytes, and its marks."""
    return F.ceil(F.octet_length(text) / 4) + 8


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256, targets: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as training windows.

    Turns go by ``turn``, then role and text. Returns per window ``conv_id``,
    ``window`` (ascending, with gaps), ``formatted``, ``n_repeated`` (leading turns
    that only repeat context) and ``loss_spans``: ``start`` and ``length`` in
    characters of each target text in ``formatted``.

    A window stays within ``budget`` tokens as long as no turn takes more than
    half of what the system turn and ``history`` leave; a longer turn is never
    cut. Null roles and texts are empty ones. A conversation id may be null.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("n", F.row_number().over(order))
            .withColumn("tokens", turn_tokens(F.col("text")))
            .withColumn("begin", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
            .withColumn("lead", F.first(F.when(F.col("role") == "system", F.struct("role", "text", "tokens"))).over(order)))
    room = F.greatest(F.lit(1), F.floor((budget - history - F.coalesce("lead.tokens", F.lit(0))) / 2))
    later = Window.partitionBy("conv_id").orderBy("window").rangeBetween(1, Window.unboundedFollowing)
    rows = (rows.withColumn("window", F.floor(F.col("begin") / room))
            .withColumn("next", F.min(F.struct("window", "begin")).over(later)))
    again = F.col("next").isNotNull() & (F.col("next.begin") - F.col("begin") <= history) & ~(F.col("lead").isNotNull() & (F.col("n") == 1))
    uses = F.when(again, F.array(F.struct(F.col("window"), F.lit(False).alias("again")), F.struct(F.col("next.window"), F.lit(True).alias("again")))
                  ).otherwise(F.array(F.struct(F.col("window"), F.lit(False).alias("again"))))
    parts = (rows.withColumn("use", F.explode(uses))
             .groupBy("conv_id", F.col("use.window").alias("window"))
             .agg(F.sort_array(F.collect_list(F.struct("n", F.col("use.again").alias("again"), "role", "text"))).alias("turns"),
                  F.first("lead").alias("lead")))
    # The system turn leads every window but the one that holds it.
    missing = F.col("lead").isNotNull() & (F.element_at("turns", 1)["n"] > 1)
    lead = F.array(F.struct(F.lit(1).alias("n"), F.lit(True).alias("again"), F.col("lead.role").alias("role"), F.col("lead.text").alias("text")))
    parts = parts.withColumn("turns", F.when(missing, F.concat(lead, "turns")).otherwise(F.col("turns")))

    def marked(t: Column) -> Column:
        head = F.concat(F.lit("<turn "), escape(t["role"]), F.lit(">"))
        return F.struct(head.alias("head"), escape(t["text"]).alias("body"), (~t["again"] & t["role"].isin(*targets)).alias("target"), t["again"].alias("again"))

    parts = parts.select("conv_id", "window", F.transform("turns", marked).alias("turns"))
    size = F.transform("turns", lambda t: F.char_length(t["head"]) + F.char_length(t["body"]) + len("</turn>"))
    parts = parts.withColumn("sizes", size)
    ends = F.aggregate("sizes", F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))
    parts = parts.withColumn("starts", ends)
    spans = F.transform("turns", lambda t, i: F.struct(
        (F.get("starts", i) + F.char_length(t["head"])).alias("start"), F.char_length(t["body"]).alias("length"), t["target"].alias("target")))
    return parts.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("</turn>"))), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: t["again"])).alias("n_repeated"),
        F.transform(F.filter(spans, lambda s: s["target"]), lambda s: F.struct(s["start"], s["length"])).alias("loss_spans"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read windows back: per window its new ``turns`` (role, text) and its ``loss_text``."""
    turns = F.filter(F.split("formatted", "</turn>"), lambda x: x != "")
    turns = F.slice(turns, F.col("n_repeated") + 1, F.greatest(F.lit(1), F.size(turns)))
    role = lambda x: unescape(F.substring_index(F.substr(x, F.lit(len("<turn ") + 1)), ">", 1))
    text = lambda x: unescape(F.substring_index(x, ">", -1))
    loss = F.transform("loss_spans", lambda s: F.substr("formatted", s["start"] + 1, s["length"]))
    return windows.select("conv_id", "window", "formatted",
                          F.transform(turns, lambda x: F.struct(role(x).alias("role"), text(x).alias("text"))).alias("turns"),
                          F.array_join(F.transform(loss, unescape), "").alias("loss_text"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest each: all turns, and all text under the loss mask."""
    back = read_windows(chat_windows(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    part = F.struct("window", said.alias("said"), "loss_text")
    whole = back.groupBy("conv_id").agg(
        F.sum(F.size("turns")).cast("long").alias("n_turns"), F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.char_length("formatted")).cast("long").alias("formatted_chars"))
    loss = F.array_join(F.col("parts.loss_text"), "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join(F.col("parts.said"), ""), 256).alias("turns_sha256"),
                        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
