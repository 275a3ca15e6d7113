"""License notices in texts: exact phrases, and blocks that hold most of a known notice.

A line of text matches a notice when it holds at least a given share of the
notice's distinct words. So does a run of words about as long as the notice,
whatever line breaks it has. Words of all notices are ordered by how rare they are in
the corpus. A line can only match if it has one of the notice's rarest words (the
prefix), enough known words in all (length), and enough of them from that rare
word on (position); only then are the words compared. Runs are only compared
in texts that have one of the rarest words and enough of the notice's words in all.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that name a license, with the label each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual notices of public licenses, with their labels.
NOTICES = {
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files, to deal in the Software without restriction",
    "mit-release": "Released under the MIT License",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met",
    "cc-by-4.0": "This work is licensed under the Creative Commons Attribution 4.0 International License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
}

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Creative Commons licenses by short name, long name or address, with their elements and version.
_ELEMENT = rf"(?:nc|sa|nd|non(?:{GAP})?commercial|share(?:{GAP})?alike|no(?:{GAP})?deriv(?:ative)?s?(?:{GAP}works)?)(?![0-9a-z])"
_VERSION = r"[1-4]\.[0-9](?![0-9a-z])"
COMMONS = (rf"(?<![0-9a-z])(?:cc(?:-by(?![0-9a-z])|{GAP}by(?={GAP}(?:{_ELEMENT}|{_VERSION})))"
           rf"|creative{GAP}commons{GAP}attribution(?![0-9a-z])|creativecommons\.org/licenses/by(?![0-9a-z]))"
           rf"(?:{GAP}{_ELEMENT})*(?:(?:{GAP}(?:international|public|license|licence|version))*{GAP}{_VERSION})?"
           rf"|(?<![0-9a-z])cc0(?![0-9a-z])|creativecommons\.org/publicdomain/zero(?![0-9a-z])")


def words(text: Column) -> Column:
    """Words of a lower-cased text: runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(text, GAP), "")


def commons_label(name: Column) -> Column:
    """``cc-by-nc-4.0`` and the like for a name that ``COMMONS`` found."""
    part = lambda pattern, label: F.when(name.rlike(pattern), F.lit(label))
    version = F.regexp_extract(name, _VERSION, 0)
    by = F.concat_ws("-", F.lit("cc-by"), part("nc|commercial", "nc"), part("nd|deriv", "nd"), part("sa|alike", "sa"),
                     F.when(version != "", version))
    return F.when(name.rlike("cc0|zero"), F.lit("cc0-1.0")).otherwise(by)


def notice_words(notice: str) -> list[str]:
    return sorted({w for w in re.split(GAP, notice.lower()) if w})


def rarity_order(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> list[str]:
    """``vocabulary`` from the rarest word to the commonest, by documents that hold it."""
    held = F.array_intersect(words(F.lower(F.col(f"`{text_col}`"))), F.array(*map(F.lit, vocabulary)))
    counts = {r["word"]: r["count"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def scan_licenses(docs: DataFrame, text_col: str = "text", notices: dict[str, str] | None = None, share: float = 0.8) -> DataFrame:
    """Replace each whole text by the licenses it names.

    ``n_words``; ``n_base``, places where a phrase of ``PHRASES`` stands, with the
    smallest and largest word position ``first_word`` and ``last_word`` (null
    without any); ``base_labels`` from these; ``labels``, also from lines and runs of
    words that hold ``share`` of a notice's words, and from names of Creative Commons licenses; ``score``, the largest such share, 1 with a
    phrase or such a name and 0 without any match. Null texts are empty ones.
    Older columns of these names are replaced.
    """
    docs = docs.drop("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    notices = NOTICES if notices is None else notices
    order = rarity_order(docs, sorted({w for n in notices.values() for w in notice_words(n)}), text_col)
    known = F.array(*map(F.lit, order))
    names = [c for c in docs.columns if c != text_col]
    kept = [F.col(f"`{c}`") for c in names]
    rows = docs.select(*kept, F.lower(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("_text"))
    rows = rows.withColumn("_words", words(F.col("_text")))

    def places(phrase: str) -> Column:
        parts = phrase.split(" ")
        here = lambda i: F.coalesce(_all([F.get("_words", i + k) == w for k, w in enumerate(parts)]), F.lit(False))
        return F.filter(F.sequence(F.lit(0), F.size("_words") - 1), here)

    # Positions are only looked for where the last word of every phrase occurs.
    last = sorted({p.split(" ")[-1] for p in PHRASES})
    some = F.lit(False)
    for w in last:
        some = some | F.col("_text").contains(w)
    found = F.when(some & (F.size("_words") > 0), F.struct(*(places(p).alias(label) for p, label in PHRASES.items())))
    rows = rows.withColumn("_found", found)
    every = F.concat(*(F.coalesce(F.col(f"_found.{label}"), F.array().cast("array<int>")) for label in PHRASES.values()))
    base = F.array(*(F.when(F.size(F.col(f"_found.{label}")) > 0, F.lit(label)) for label in PHRASES.values()))

    tests = []
    for label, notice in notices.items():
        own = [w for w in order if w in set(notice_words(notice))]
        least = max(1, math.ceil(share * len(own) - 1e-9))
        tests.append((label, own, own[:len(own) - least + 1], least))
    rare = sorted({w for _, _, prefix, _ in tests for w in prefix})
    reach = {label: math.ceil(len([w for w in re.split(GAP, notice.lower()) if w]) / share) for label, notice in notices.items()}
    # Known words of each line, rarest first; only texts with one of the rare words are split into lines.
    blocks = F.when(F.arrays_overlap("_words", F.array(*map(F.lit, rare))),
                    F.transform(F.split("_text", "\n"), lambda x: F.array_intersect(known, words(x))))
    rows = rows.withColumn("_blocks", blocks)

    def containment(block: Column, own: list[str], prefix: list[str], least: int) -> Column:
        first = F.least(*(F.when(F.array_position(block, w) > 0, F.array_position(block, w)) for w in prefix), F.lit(1 << 30).cast("long"))
        enough = (F.size(block) >= least) & (F.size(block) - first + 1 >= least)
        both = F.size(F.array_intersect(block, F.array(*map(F.lit, own))))
        return F.when(enough & (both >= least), both / len(own)).otherwise(F.lit(0.0))

    # Python's default arguments would count as parameters of the lambda.
    best = lambda own, prefix, least: F.array_max(F.transform("_blocks", lambda b: containment(b, own, prefix, least)))
    shares = [best(*t[1:]) for t in tests]

    def nearby(label: str, own: list[str], least: int) -> Column:
        """The largest share of a notice's words in a run of words that starts with one of them."""
        these = F.array(*map(F.lit, own))
        starts = F.filter(F.sequence(F.lit(0), F.size("_words") - 1), lambda i: F.array_contains(these, F.get("_words", i)))
        held = F.transform(starts, lambda i: F.size(F.array_intersect(F.slice("_words", i + 1, reach[label]), these)))
        enough = F.size(F.array_intersect("_words", these)) >= least
        return F.when(enough, F.array_max(F.filter(held, lambda n: n >= least)) / len(own))

    runs = [nearby(label, own, least) for label, own, _, least in tests]
    rows = rows.withColumn("_shares", F.when(F.size("_blocks") > 0, F.array(*(F.greatest(a, b) for a, b in zip(shares, runs, strict=True)))))
    more = F.filter(F.transform(F.array(*(F.lit(t[0]) for t in tests)), lambda x, i: F.when(F.get("_shares", i) > 0, x)), lambda x: x.isNotNull())
    names_commons = F.col("_text").contains("cc") | F.col("_text").contains("creative")
    found = F.when(names_commons, F.regexp_extract_all("_text", F.lit(COMMONS), F.lit(0)))
    rows = rows.withColumn("_commons", F.coalesce(F.transform(found, commons_label), F.array().cast("array<string>")))
    # The notice of the plain license is part of those with more elements; an exact name says which it is.
    more = F.concat(F.filter(more, lambda x: (x != "cc-by-4.0") | (F.size("_commons") == 0)), F.col("_commons"))
    base = F.filter(base, lambda x: x.isNotNull())
    listed = lambda x: F.array_join(F.sort_array(F.array_distinct(x)), ",")
    return rows.select(*(f"`{c}`" for c in names), F.size("_words").cast("long").alias("n_words"), F.size(every).cast("long").alias("n_base"),
                       F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"),
                       listed(base).alias("base_labels"), listed(F.concat(base, more)).alias("labels"),
                       F.greatest(F.when((F.size(every) > 0) | (F.size("_commons") > 0), 1.0).otherwise(0.0), F.coalesce(F.array_max("_shares"), F.lit(0.0))).alias("score"))


def _all(tests: list[Column]) -> Column:
    out = tests[0]
    for test in tests[1:]:
        out = out & test
    return out
