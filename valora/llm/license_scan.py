"""Finds licence notices in texts by MinHash retrieval and exact containment."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from valora.llm.license_wordings import WORDINGS

#: Notices as their licences state them; WORDINGS has further ones, and further licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                         "except in compliance with the License. You may obtain a copy of the License at "
                         "http://www.apache.org/licenses/LICENSE-2.0",
    "MIT": "Released under the MIT License",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                      "and associated documentation files (the \"Software\"), to deal in the Software without "
                      "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
                      "distribute, sublicense, and/or sell copies of the Software",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-3.0 header": "This program is free software: you can redistribute it and/or modify it under the terms of "
                      "the GNU General Public License as published by the Free Software Foundation, either version 3 "
                      "of the License, or (at your option) any later version",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}

SHINGLE_WORDS, LEAST_CONTAINMENT = 5, 0.8

#: Shingles in a window of a text, and from one window to the next.
WINDOW, STRIDE = 8, 4
#: One mask per band.  A shingle hash with some bits flipped orders shingles anew, and the lowest is the band's key.
#: A window that shares a part j of its shingles with a notice's window meets it with probability 1 - (1 - j)^4.
BANDS = (0, 0x5DEECE66D1A2B3C4, -0x61C8864680B583EB, 0x2545F4914F6CDD1D)
#: Notices with fewer shingles have a window of their own in no text, so each of their shingles is a key (found surely).
LONG_NOTICE = WINDOW + STRIDE

KNOWN = ("array<struct<name:string,wordings:array<struct<shingles:array<bigint>,keys:array<bigint>,least:int,"
         "telling:array<array<bigint>>>>>>")


def _with_shingles(texts: DataFrame, text: str) -> DataFrame:
    """Adds ``_shingles``: hashes of each five words in a row, lower-cased, without punctuation."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    hashed = F.transform("_tokens", lambda w, i: F.xxhash64(w, *(F.get("_tokens", i + k) for k in range(1, SHINGLE_WORDS))))
    return texts.withColumn("_tokens", words).withColumn("_shingles", F.slice(
        hashed, F.lit(1), F.greatest(F.size("_tokens") - SHINGLE_WORDS + 1, F.lit(0)))).drop("_tokens")


def _band_keys(stride: int) -> Column:
    """The bands' keys of all windows of ``_shingles``, in one array."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("_shingles") - WINDOW + stride, F.lit(1)), F.lit(stride))
    def lowest(at: Column, mask: int) -> Column:
        return F.array_min(F.transform(F.slice("_shingles", at, F.lit(WINDOW)), lambda h: h.bitwiseXOR(F.lit(mask))))

    return F.flatten(F.transform(starts, lambda at: F.array(*(lowest(at, mask) for mask in BANDS))))


def _notices(spark: SparkSession, wordings: list[tuple[str, str]]) -> tuple[Column, Column]:
    """Array of (name, wordings), and of all their keys, as constants: their size is that of the given wordings.

    ``least`` is the number of keys that a text with the wording has at least.
    ``telling`` has, for each other licence's wording that is nearly the same,
    the shingles that tell this one from it, such as those with the version.
    """
    table = _with_shingles(spark.createDataFrame(wordings, "name string, text string"), "text")
    keys = F.when(F.size("_shingles") < LONG_NOTICE, F.col("_shingles")).otherwise(_band_keys(1))
    rows = table.select("name", F.array_distinct("_shingles").alias("shingles"), F.array_distinct(keys).alias("keys"),
                        (F.size("_shingles") < LONG_NOTICE).alias("short")).where(F.size("shingles") > 0).collect()
    own = [(row.name.split()[0], frozenset(row.shingles)) for row in rows]
    by_name: dict[str, dict[frozenset, dict]] = {}
    for row, (licence, shingles) in zip(rows, own):
        least = math.ceil(LEAST_CONTAINMENT * len(shingles))
        rivals = {shingles - other for name, other in own if len(shingles & other) >= least and name != licence}
        by_name.setdefault(row.name, {})[shingles] = {
            "shingles": row.shingles, "keys": row["keys"], "least": least if row.short else 1,
            "telling": [[*rival] for rival in rivals if rival]}
    known = [{"name": name, "wordings": [*texts.values()]} for name, texts in by_name.items()]
    # One constant as JSON: thousands of single ones would take longer to hand over than the scan.
    return (F.from_json(F.lit(json.dumps(known)), KNOWN),
            F.from_json(F.lit(json.dumps([*{key for row in rows for key in row["keys"]}])), "array<bigint>"))


def scan(docs: DataFrame, notices: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """A row for each document and notice in it: doc_id, ``license`` and ``containment``.

    Windows of a text whose keys meet those of a notice retrieve it.  The
    notice counts as found if some stretch of the text, up to 2.5 times as
    long as the notice, has at least 0.8 of its shingles; ``containment`` is
    the highest such share, over all wordings of the notice.  Where another
    licence's wording is nearly the same, the stretch must also have words that
    tell them apart.  Everything happens within the document's row.

    Defined cases: null and empty texts, and those of fewer than five words,
    have no notice; repeated rows report each; extra columns are ignored; a
    notice of fewer than five words is never found.
    """
    known, keys = _notices(docs.sparkSession, [*notices.items()] if notices else [*NOTICES.items(), *WORDINGS])
    hashed = _with_shingles(docs.select("doc_id", F.col(text).alias("_text")), "_text").drop("_text")
    keyed = hashed.withColumn("_met", F.array_intersect(F.concat("_shingles", _band_keys(STRIDE)), keys))

    def retrieved(wording: Column) -> Column:
        return F.size(F.array_intersect(wording["keys"], "_met")) >= wording["least"]

    def share(wording: Column) -> Column:
        step, size = F.ceil(F.size(wording["shingles"]) * 1.25).cast("int"), F.size(wording["shingles"])

        def of_stretch(at: Column) -> Column:
            stretch = F.array_intersect(F.slice("_shingles", at, 2 * step), wording["shingles"])
            told = F.forall(wording["telling"], lambda shingles: F.arrays_overlap(shingles, stretch))
            return F.when(told, F.size(stretch) / size).otherwise(0.0)

        return F.array_max(F.transform(F.sequence(F.lit(1), F.size("_shingles"), step), of_stretch))

    # Outer, as a filter inferred for a plain explode would hash every text twice; texts without notices drop out below.
    met = keyed.select("doc_id", "_shingles", "_met", F.explode_outer(F.when(F.size("_met") > 0, F.filter(
        known, lambda notice: F.exists(notice["wordings"], retrieved)))).alias("notice"))
    shares = F.transform(F.filter("notice.wordings", retrieved), share)
    return (met.select("doc_id", F.col("notice.name").alias("license"), F.array_max(shares).alias("containment"))
            .where(F.col("containment") >= LEAST_CONTAINMENT))
