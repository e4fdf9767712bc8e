"""Finding licence notices in texts by the Dice coefficient over word bigrams.

A text is read sentence by sentence, once with each line on its own and once with wrapped
lines joined, and each sentence is compared with the sentences of known notices.  Two sets
of bigrams of very different size cannot reach the threshold, so a sentence meets only
notices of about its own length.

Licences of a family differ in a word or a number.  So each number of a notice must also follow the
same word in the text: "Attribution-NoDerivatives 4.0" is not "Attribution 4.0".
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.storage import read_table

MIN_DICE = 0.8
SENTENCE_END = "\n|(?<=[.!?:;])(?<! v\\.)[ \t]+"

# Sentences by which each licence, named by its SPDX identifier, is commonly given.
NOTICES: Mapping[str, Sequence[str]] = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the GNU Affero General Public License v3.0.",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "you can redistribute it and/or modify it under the terms of the "
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "Released under the Apache License 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ],
    **{f"CC-{short}-{version}": [
        f"Licensed under CC {short} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {kind} License.",
    ] for short, name in (
        ("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-SA", "Attribution-ShareAlike"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ) for version, kind in (("4.0", "International"), ("3.0", "Unported"))},
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License v2.0.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation, either version 2 of the "
        "License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License v3.0.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "you can redistribute it and/or modify it under the terms of the "
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the "
        "License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "you can redistribute it and/or modify it under the terms of the "
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
}

# A licence whose text contains the notices of another one.
CONTAINS = {"BSD-3-Clause": "BSD-2-Clause"}


def readings(pieces: Column) -> Column:
    """``(sentence, wrapped, words)`` for each piece of a text, and for each sentence that is wrapped over several.

    A wrapped sentence has the number of its first line.  It ends at a line without words,
    or at a line that ends a sentence.
    """
    single = F.transform(pieces, lambda piece, i: F.struct(
        i.alias("sentence"), F.lit(False).alias("wrapped"), piece.alias("words")))
    numbered = F.transform(pieces, lambda piece, i: F.when(
        piece.rlike("[\\p{L}\\p{N}]"), F.concat(i.cast("string"), F.lit("\t"), F.rtrim(piece, F.lit(" \t\r")))).otherwise("."))
    # Only a semicolon leaves a sentence open here: some notices have one where others have a comma.
    joined = F.filter(F.split(F.array_join(numbered, "\n"), "(?<=[.!?:])\n"), lambda run: run.rlike("\n[0-9]"))
    wrapped = F.transform(joined, lambda run: F.struct(
        F.substring_index(run, "\t", 1).cast("int").alias("sentence"), F.lit(True).alias("wrapped"),
        F.regexp_replace(run, "(^|\n)[0-9]+\t", " ").alias("words")))
    return F.concat(single, wrapped)


def bigrams(sentence: Column) -> Column:
    """The distinct pairs of neighbouring words, lower-cased and without punctuation."""
    split = F.split(F.trim(F.regexp_replace(F.lower(sentence), "[^\\p{L}\\p{N}]+", " ")), " ")
    pairs = lambda words: F.transform(
        F.slice(words, 1, F.size(words) - 1), lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1)))
    # As the argument of a function the words are split once, not once for each pair.
    return F.array_distinct(F.get(F.transform(F.array(split), pairs), 0))


def _ends_in_number(bigram: Column) -> Column:
    return bigram.rlike(" v?[0-9]+$")


def notice_bigrams(spark: SparkSession, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """``(notice, license, notice_size, numbers, bigram)`` for the given notices.

    ``numbers`` counts the bigrams that end in a number.
    """
    rows = [(i, license_id, text) for i, (license_id, text) in enumerate(
        (license_id, text) for license_id, texts in notices.items() for text in texts)]
    return (
        spark.createDataFrame(rows, "notice int, license string, text string")
        .select("notice", "license", bigrams(F.col("text")).alias("pairs"))
        .select("notice", "license", F.size("pairs").alias("notice_size"),
                F.size(F.filter("pairs", _ends_in_number)).alias("numbers"), F.explode("pairs").alias("bigram"))
    )


def find_licenses(documents: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES,
                  min_dice: float = MIN_DICE) -> DataFrame:
    """``(doc_id, license, sentence, dice)``: the licences that each text names.

    ``sentence`` is the number of the best matching sentence, counted from 0.  A sentence
    names only the licence that it resembles most; of equals, the first by name.  A licence
    that contains the notices of another one is named alone.  Texts that are null or name no licence give no row.
    """
    # The outer forms add no filters, which would work out every sentence a second time.
    sentences = (
        documents.select("doc_id", F.split("text", SENTENCE_END).alias("pieces"))
        .select("doc_id", F.explode_outer(readings(F.col("pieces"))).alias("read")).select("doc_id", "read.*")
    )
    # Sets of sizes a and b reach a Dice coefficient d only if a is between these multiples of b.
    least, most = min_dice / (2 - min_dice), (2 - min_dice) / min_dice
    shared = (
        sentences.select("doc_id", "sentence", "wrapped", bigrams(F.col("words")).alias("pairs"))
        .select("doc_id", "sentence", "wrapped", F.size("pairs").alias("size"), F.explode_outer("pairs").alias("bigram"))
        .join(F.broadcast(notice_bigrams(documents.sparkSession, notices)), "bigram")
        .where(F.col("size").between(F.col("notice_size") * least, F.col("notice_size") * most))
        .groupBy("doc_id", "sentence", "wrapped", "size", "notice", "license", "notice_size", "numbers")
        .agg(F.count(F.lit(1)).alias("shared"), F.count_if(_ends_in_number(F.col("bigram"))).alias("same_numbers"))
        .where("same_numbers = numbers")
    )
    dice = 2 * F.col("shared") / (F.col("size") + F.col("notice_size"))
    best = (
        shared.withColumn("dice", dice).where(F.col("dice") >= min_dice)
        .groupBy("doc_id", "sentence").agg(F.min(F.struct(-F.col("dice"), "license")).alias("best"))
    )
    named = best.groupBy("doc_id", F.col("best.license").alias("license")).agg(
        F.min(F.struct(F.col("best.col1").alias("dice"), "sentence")).alias("first"))
    whole = F.create_map(*[F.lit(x) for whole, part in CONTAINS.items() for x in (part, whole)])
    return (
        named.groupBy("doc_id").agg(F.collect_list(F.struct("license", "first.sentence", (-F.col("first.dice")).alias("dice"))).alias("all"))
        .select("doc_id", F.inline(F.filter("all", lambda found: ~F.coalesce(
            F.array_contains(F.col("all.license"), F.try_element_at(whole, found["license"])), F.lit(False)))))
    )


def document_licenses(spark, data_dir: str) -> DataFrame:
    """The licences that documents name."""
    return find_licenses(read_table(spark, data_dir, "documents"))
