"""License notices in documents, by min-hash bands over text windows.

Documents and notices are cut into all their windows of five words. Each band keeps the
smallest of a window's three-word shingle hashes under its own order, so two windows share
a band with the probability of their Jaccard similarity. A text that repeats a notice with
at most a fifth of its shingles changed has a whole window in common with it, which every
band finds. Shingle containment near the window then decides.

Result: one row for each document and license with at least ``CONTAINMENT`` of the notice's
shingles. Case, punctuation and white space don't count; null and empty texts hold no
notice; rows that repeat an id and text count once. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Usual short notices: license, text.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]

SHINGLE = 3
WINDOW = 3  # shingles in a window: five words
CONTAINMENT = 0.8
# Each band orders shingles by hashing them again with its own number.
BANDS = range(2)


def _shingled(df: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``: hashes of its three-word runs in order, or of the
    whole text if it is shorter."""
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - SHINGLE + 1, F.lit(1)))
    return (
        df.withColumn("words", words)
        .withColumn("shingles", F.transform(starts, lambda at: F.xxhash64(F.slice("words", at, SHINGLE))))
        .drop("text", "words")
    )


def _banded(df: DataFrame) -> DataFrame:
    """Add ``bands``: structs of window start and band value for the windows of column
    ``shingles``. Each order is a column of its own, so it is computed once for a text."""
    def order(number: int) -> Column:
        return F.transform("shingles", lambda h: F.xxhash64(h, F.lit(number)))

    ordered = {f"order{number}": order(number) for number in BANDS}

    def band(name: str) -> Column:
        last = F.greatest(F.size(name) - WINDOW + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda at: F.struct(
            at.alias("at"), F.array_min(F.slice(name, at, WINDOW)).alias("value")
        ))

    return df.withColumns(ordered).withColumn("bands", F.concat(*map(band, ordered))).drop(*ordered)


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licenses of ``docs(doc_id, text)`` as ``doc_id, license, containment``. The notices
    are a short list of templates, held by every task."""
    spark = docs.sparkSession
    templates = _shingled(spark.createDataFrame(notices, "license string, text string"))
    values = _banded(templates).select(
        F.explode(F.filter("bands", lambda b: b["value"].isNotNull())).alias("band"), "license", "shingles"
    ).select(
        "band.value", "license", F.col("shingles").alias("notice")
    ).distinct()
    known = [row["value"] for row in values.select("value").distinct().collect()]
    found = (
        _banded(_shingled(docs.select("doc_id", "text")))
        # A filter on the hits would be pushed down and compute the bands again for each window.
        .select("doc_id", "shingles", F.explode(F.filter("bands", lambda b: b["value"].isin(known))).alias("hit"))
        .join(F.broadcast(values), F.col("hit.value") == F.col("value"))
    )
    reach = F.size("notice")
    first = F.greatest(F.col("hit.at") - reach, F.lit(1))
    near = F.slice("shingles", first, F.col("hit.at") - first + WINDOW + reach)
    contained = F.size(F.array_intersect("notice", near)) / F.size(F.array_distinct("notice"))
    return (
        found.select("doc_id", "license", contained.alias("containment"))
        .where(F.col("containment") >= CONTAINMENT)
        .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"))
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
