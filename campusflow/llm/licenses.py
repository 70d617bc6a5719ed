"""Licence notices in texts, found by votes on diagonals.

Every pair of neighbouring words in a text is looked up among the pairs of the
licence templates. If a text holds a template, the matches lie on one diagonal:
position in the text minus position in the template stays the same. Neighbouring
diagonals are merged into spans to allow for words put in or left out, and a span
counts if the pairs met on it cover enough of the template.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class Template(NamedTuple):
    """A phrase that shows a licence; ``coverage`` is the share of its word pairs that a text must hold."""

    label: str
    words: str
    coverage: float
    is_name: bool


# Names of licences, which are counted wherever they stand.
NAMES = (
    Template("mit", "mit license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
)
# Opening words of licences and of their notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files", 0.7, False),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
             0.7, False),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published "
                    "by the free software foundation", 0.7, False),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
                    "that the following conditions are met", 0.7, False),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                    "hereby granted", 0.7, False),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", 0.7, False),
    Template("cc-by", "cc by 4 0", 1.0, False),
    Template("cc-by", "cc by 3 0", 1.0, False),
    Template("cc-by", "creative commons attribution", 1.0, False),
    Template("cc-by-nc", "cc by nc", 1.0, False),
    Template("cc-by-sa", "cc by sa", 1.0, False),
    Template("cc0", "cc0 1 0 universal", 1.0, False),
)
# What follows the opening words: conditions, disclaimers and notices, paragraph by paragraph, as texts often hold only some.
PARAGRAPHS = tuple(Template(label, words, 0.7, False) for label, words in (
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties "
            "of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders "
            "be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of "
            "or in connection with the software or the use or other dealings in the software"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an "
               "as is basis without warranties or conditions of any kind either express or implied see the license for the specific "
               "language governing permissions and limitations under the license"),
    ("gpl", "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty "
            "of merchantability or fitness for a particular purpose see the gnu general public license for more details"),
    ("gpl", "you should have received a copy of the gnu general public license along with this program"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
            "disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
            "derived from this software without specific prior written permission"),
    ("bsd", "this software is provided by the copyright holders and contributors as is and any express or implied warranties including "
            "but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no "
            "event shall the copyright holder or contributors be liable for any direct indirect incidental special exemplary or "
            "consequential damages"),
    ("isc", "the software is provided as is and the author disclaims all warranties with regard to this software including all implied "
            "warranties of merchantability and fitness"),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
))
# Identifiers in the first lines of source files.
IDENTIFIERS = tuple(Template(label, f"spdx license identifier {name}", 1.0, False) for label, name in (
    ("mit", "mit"), ("apache", "apache 2 0"), ("gpl", "gpl 2 0"), ("gpl", "gpl 3 0"), ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"),
    ("isc", "isc"), ("mpl", "mpl 2 0"), ("cc0", "cc0 1 0")))
TEMPLATES = NAMES + NOTICES + PARAGRAPHS + IDENTIFIERS

# Pairs of these words stand in any text and cast no vote.
COMMON = frozenset("a and any are by for in is it of or that the this to under with you".split())
#: Diagonals at most this far apart belong to one span.
SHIFT = 3

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def template_pairs(spark: SparkSession, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """(template, label, is_name, needed, at, gram, first, second): every word pair that votes."""
    rows = []
    for number, template in enumerate(templates):
        words = template.words.split()
        pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:])) if not {a, b} <= COMMON]
        rows += [(number, template.label, template.is_name, template.coverage, len(pairs), *pair) for pair in pairs]
    return spark.createDataFrame(
        rows, "template int, label string, is_name boolean, coverage double, pairs int, at int, first string, second string"
    ).withColumn("gram", F.xxhash64("first", "second"))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licences per document, with the places of their names.

    Columns: key, n_words, n_base (places of names), first_word and last_word
    (their smallest and largest start), base_labels (labels of names), labels (of
    notices, too) and score, the best coverage of a template that counts. A null
    text has no words; rows that repeat a key are read as one document.
    """
    # Lower-casing first turns A-Z into letters that the word pattern accepts; other letters stay inside words either way.
    words = docs.select(F.col(key).alias("key"), F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)).alias("words"))
    places = words.select("key", "words", F.explode_outer(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))).alias("i"))
    word = lambda i: F.get("words", i)
    pairs = places.select("key", "i", F.when(F.col("i") == 0, F.greatest(F.size("words"), F.lit(0))).alias("n_words"),
                          word(F.col("i")).alias("a"), word(F.col("i") + 1).alias("b"),
                          F.xxhash64(word(F.col("i")), word(F.col("i") + 1)).alias("gram_here"))
    # The templates are a fixed list of some hundred pairs.
    grams = F.broadcast(template_pairs(docs.sparkSession, templates))
    same = (pairs["gram_here"] == grams["gram"]) & (pairs["a"] == grams["first"]) & (pairs["b"] == grams["second"])
    met = pairs.join(grams, same, "left").where("template IS NOT NULL OR i IS NULL OR i = 0")

    # A name counts only where it stands whole, so its diagonals stay apart.
    reach = F.when(F.col("is_name"), 0).otherwise(SHIFT)
    line = Window.partitionBy("key", "template").orderBy("diagonal")
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > reach, F.lit(True)).cast("int")
    # A place in the template votes once for a span, on however many diagonals it is met.
    spans = (met.withColumn("diagonal", F.col("i") - F.col("at")).withColumn("begins", begins).withColumn("span", F.sum("begins").over(line))
             .groupBy("key", "template", "label", "is_name", "coverage", "pairs", "span")
             .agg(F.max("n_words").alias("n_words"), F.countDistinct("at").alias("votes"), F.min("diagonal").alias("start")))
    share = F.col("votes") / F.col("pairs")
    counts, named = share >= F.col("coverage"), (share >= F.col("coverage")) & F.col("is_name")
    joined = lambda of: F.array_join(F.array_sort(F.collect_set(F.when(of, F.col("label")))), ",")
    return spans.groupBy("key").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count(F.when(named, 1)).alias("n_base"),
        F.min(F.when(named, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("start"))).cast("long").alias("last_word"),
        joined(named).alias("base_labels"), joined(counts).alias("labels"),
        F.coalesce(F.max(F.when(counts, share)), F.lit(0.0)).alias("score")).withColumnRenamed("key", key)


def licenses_job(spark, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
