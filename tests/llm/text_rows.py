"""Rows that the tests of the text operators share. All texts are made up."""

from pyspark.sql import DataFrame, SparkSession

LONG = " ".join(f"word{i % 977} and{i % 31}." + "\n" * (i % 40 == 0) for i in range(60_000))

#: Null, empty, blank and very long texts, a repeated row, a repeated text, null and odd sources.
ODD = [
    (1, None, "a"), (2, "", "a"), (3, " \n\t \r", "b"), (4, LONG, "b"), (5, "One short line.", None), (5, "One short line.", None),
    (6, "One short line.", ""), (7, "ünï çödé 漢字 \U0001f600 ﬁn", "a"), (8, "\x00\x1f|\x7f", "a"), (9, "one", "a b"),
]


def documents(spark: SparkSession, rows: list[tuple] = ODD) -> DataFrame:
    """(doc_id, text, source), with further columns named like those that operators use inside."""
    schema = "doc_id bigint, text string, source string, key string, row string, size string, label string, n_chars int"
    return spark.createDataFrame([(*r, "key", "row", "size", "label", None if r[1] is None else len(r[1])) for r in rows], schema)
