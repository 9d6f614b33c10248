"""License scans: which documents carry license names or notices, and where.

Every pair of neighbouring words in a document is looked up among the word pairs of license
phrases and notices. A hit votes for a diagonal: its position in the document less its
position in the template. A diagonal is one place in the text, and it keeps which template positions were hit there.
Words inserted or lost move later votes to a neighbouring diagonal, so a notice is verified over
near diagonals together: its word pairs must follow each other in the text as they do in the notice.
Everything runs as Spark expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A phrase must stand word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences of common licenses, so that any part of a license text tells it; most words of one must stand in order.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
               "without warranties or conditions of any kind either express or implied"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute "
            "sublicense and or sell copies of the software"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of "
            "merchantability fitness for a particular purpose and noninfringement"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
            "in the documentation and or other materials provided with the distribution"),
    ("bsd", "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not "
            "limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "the software is provided as is and the author disclaims all warranties with regard to this software including all implied "
            "warranties of merchantability and fitness"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and "
             "redistribute it freely"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying "
              "documentation covered by this license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under the creative commons attribution sharealike license"),
    ("cc0", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0", "to the extent possible under law has waived all copyright and related or neighboring rights to"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled "
                  "binary for any purpose commercial or non commercial and by any means"),
    ("all-rights-reserved", "all rights reserved no part of this publication may be reproduced"),
]

MIN_COVERAGE = 0.7   # of a notice's word pairs, in order
MAX_SHIFT = 6        # diagonals that a notice may spread over, by words inserted or lost
MAX_PAIRS = 63       # positions of a phrase or notice that fit into one number


def _pairs(words: Column) -> Column:
    """Hashes of all neighbouring word pairs."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.xxhash64(a, b))


def templates(spark: SparkSession) -> DataFrame:
    """Word pairs of all phrases and notices with their positions: a few hundred rows, whatever the documents."""
    rows = [(k, label, True, text) for k, (text, label) in enumerate(PHRASES.items())]
    rows += [(len(PHRASES) + k, label, False, text) for k, (label, text) in enumerate(NOTICES)]
    if max(len(text.split()) for *_, text in rows) > MAX_PAIRS + 1:
        raise ValueError(f"phrases and notices have at most {MAX_PAIRS + 1} words")
    known = spark.createDataFrame(rows, "template int, label string, is_phrase boolean, words string")
    return (known.withColumn("words", F.split("words", " "))
            .select("template", "label", "is_phrase", (F.size("words") - 1).alias("pairs"), F.posexplode(_pairs(F.col("words"))).alias("at", "pair")))


def _in_order(near: Column, diagonal: Column, pairs: Column) -> Column:
    """How many of a template's pairs stand in the text in the template's order, on a diagonal and the ``MAX_SHIFT`` after it.

    ``near`` lists these diagonals with their ``hits``. This is the longest common subsequence within a
    band: after each template position, ``best`` holds its length up to every diagonal's place in the text.
    """
    width = MAX_SHIFT + 1
    band = F.transform(F.array(*map(F.lit, range(width))), lambda shift: F.aggregate(
        near, F.lit(0).cast("long"), lambda hits, one: F.when(one["diagonal"] == diagonal + shift, one["hits"]).otherwise(hits)))

    def further(best: Column, at: Column) -> Column:
        hit_or_not = F.zip_with(best, band, lambda length, hits: length + F.getbit(hits, at).cast("int"))
        lost = F.concat(F.slice(best, 2, width - 1), F.array(F.lit(0)))
        reached = F.zip_with(hit_or_not, lost, lambda a, b: F.greatest(a, b))
        return F.transform(reached, lambda _, k: F.array_max(F.slice(reached, F.lit(1), k + 1)))

    start = F.array(*[F.lit(0)] * width)
    return F.aggregate(F.sequence(F.lit(0), pairs - 1), start, further, lambda best: F.array_max(best))


def scan_licenses(docs: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row for each row of ``docs``: its license phrases, notices and labels.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word`` are the smallest
    and largest start among them (words count from 0). ``labels`` adds the notices found.
    ``score`` is the greatest part of any phrase or notice that stands in one place, 1 for a whole one;
    a few of its words that repeat many times count once.
    Null and empty texts have no words and no labels; other columns of ``docs`` are not read.
    """
    lowered = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                        F.array_remove(F.split(lowered, BETWEEN_WORDS), "").alias("words"))
    pairs = texts.select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                         F.posexplode_outer(_pairs(F.col("words"))).alias("position", "pair"))
    # the first pair of a text stays without a hit, so that every text has a row
    hits = (pairs.join(F.broadcast(templates(docs.sparkSession)), "pair", "left")
            .where(F.col("template").isNotNull() | (F.coalesce("position", F.lit(0)) == 0)))
    text, template = ["row", "doc_id", "n_words"], ["template", "label", "is_phrase", "pairs"]
    diagonals = (hits.groupBy(*text, *template, (F.col("position") - F.col("at")).cast("long").alias("diagonal"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("hits")))

    onwards = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(0, MAX_SHIFT)
    places = (diagonals.withColumn("near", F.collect_list(F.struct("diagonal", "hits")).over(onwards))
              .withColumn("seen", F.bit_count(F.bit_or("hits").over(onwards)))
              .withColumn("covered", F.when(~F.col("is_phrase") & (F.col("seen") >= min_coverage * F.col("pairs")),
                                            _in_order(F.col("near"), F.col("diagonal"), F.col("pairs")))
                          .otherwise(F.bit_count("hits")) / F.col("pairs")))
    phrase = F.col("is_phrase") & (F.col("covered") == 1)
    notice = ~F.col("is_phrase") & (F.col("covered") >= min_coverage)
    listed = lambda found: F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",")
    return places.groupBy(*text).agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("diagonal"))).alias("first_word"),
        F.max(F.when(phrase, F.col("diagonal"))).alias("last_word"), listed(phrase).alias("base_labels"),
        listed(phrase | notice).alias("labels"), F.coalesce(F.max("covered"), F.lit(0.0)).alias("score")).drop("row")
