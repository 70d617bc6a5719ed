"""Mix sources to target weights: how many words of every document a training run takes.

Every document gets a random key from a hash. Within a source the documents
stand in the order of their keys, and the mix takes them from the front until
the source's budget is spent, starting over if the budget exceeds the source.
The keys' range is cut into slices whose sizes are summed first, so prefix sums
need a sort only inside the one slice in which a source's budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.session import stored

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: How often a source may be repeated.
MAX_EPOCHS = 3
#: Rows of a source in one slice of the key range, at most about.
SLICE_ROWS = 20_000
#: Another value gives another order of the documents.
SEED = 20_011

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size): the sources' weighted shares of all words.

    A target stops at ``max_epochs`` times its source; what is over goes to the
    others by weight. All targets below their stop are then one level times
    their weight. With the sources ordered by the level at which they stop, the
    level that each would leave to the rest peaks at the right one. The windows
    span one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    stop = F.col("source_size") * max_epochs
    by_stop = Window.orderBy(stop / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_stop.rowsBetween(Window.unboundedPreceding, -1), by_stop.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(stop).over(before), F.lit(0))
    return (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")))
            .withColumn("level", left / F.sum("weight").over(after))
            .withColumn("target", F.least(stop.cast("double"), F.col("weight") * F.max("level").over(everything)))
            .drop("weight", "level"))


def _random_key(key: str) -> Column:
    return F.xxhash64(F.lit(SEED), F.col(key))


def mixing_plan(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes (key, source, size, random), and each source's budget and cut.

    A source takes ``epochs`` times everything, once more every document before
    (cut_random, cut_key), and ``cut_words`` words of the document at the cut.
    """
    sized = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"),
                               _random_key(key).alias("random")), "mixing-sizes")
    bits = max(1, math.ceil(math.log2(max(sized.count(), 1) / SLICE_ROWS + 1)))
    sliced = sized.withColumn("slice", F.shiftright("random", 64 - bits))
    slices = stored(sliced.groupBy("source", "slice").agg(F.sum("size").alias("words")), "mixing-slices")
    totals = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    size = F.greatest("source_size", F.lit(1))
    budgets = stored(source_targets(totals, weights, max_epochs)
                     .withColumn("budget", F.round("target").cast("long"))
                     .withColumn("epochs", F.floor(F.col("budget") / size))
                     .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size")), "mixing-budgets")

    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    begun = slices.withColumn("begin", F.sum("words").over(upto) - F.col("words"))
    cut_slices = (begun.join(budgets.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
                  .where("begin <= rest AND rest < begin + words").select("of", F.col("slice").alias("at"), "begin", "rest"))
    inside = Window.partitionBy("source").orderBy("random", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (sliced.join(stored(cut_slices, "mixing-cuts"), F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
            .withColumn("before", F.col("begin") + F.sum("size").over(inside) - F.col("size"))
            .where("before <= rest AND rest < before + size")
            .select("of", F.col("random").alias("cut_random"), F.col("key").alias("cut_key"), (F.col("rest") - F.col("before")).alias("cut_words")))
    plan = budgets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest", "budget")
    return sized, stored(plan.withColumnRenamed("source", "planned"), "mixing-plan")


def _before_cut() -> Column:
    return (F.col("random") < F.col("cut_random")) | ((F.col("random") == F.col("cut_random")) & (F.col("key") < F.col("cut_key")))


def _at_cut() -> Column:
    return (F.col("random") == F.col("cut_random")) & F.col("key").eqNullSafe(F.col("cut_key"))


def words_taken(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(key, source, size, source_size, target, taken) of every document.

    Null texts have no words; a null source is a source of its own, last by
    name. Rows that repeat a key and meet the cut are all cut at the same word.
    The same rows give the same result, however they are partitioned.
    """
    sized, plan = mixing_plan(docs, key, text, source, weights, max_epochs)
    last = F.when(_before_cut(), F.col("size")).when(_at_cut(), F.least("size", "cut_words")).otherwise(0)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("planned"))).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + last).alias("taken"))


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", length: str = "n_chars",
                  weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mixed collection in the documents' own columns: a row for each time a document is taken.

    The document at a source's cut ends after its last word that is taken.
    Documents without words are never taken.
    """
    _, plan = mixing_plan(docs, key, text, source, weights, max_epochs)
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(source).alias("of"),
                       F.col(text).alias("whole"), _random_key(key).alias("random"))
    part = F.when(_at_cut(), F.col("cut_words")).otherwise(0)
    copies = (rows.where(F.col("whole").rlike(WORD)).join(plan, F.col("of").eqNullSafe(F.col("planned")))
              .withColumn("part", part)
              .withColumn("times", F.col("epochs") + F.when(_before_cut() | (F.col("part") > 0), 1).otherwise(0))
              .where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))))
    # Pieces of one word and the white space after it; a text may begin with white space.
    pieces = F.split("whole", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.col("whole").rlike(r"\A[\x20\x09-\x0D]").cast("int")
    is_cut = (F.col("part") > 0) & (F.col("copy") == F.col("times"))
    cut = copies.withColumn("taken_text", F.when(is_cut, F.array_join(
        F.slice(pieces, F.lit(1), F.col("part").cast("int") + leading), "")).otherwise(F.col("whole")))
    new = {text: F.col("taken_text"), length: F.when(is_cut, F.length("taken_text")).otherwise(
        F.col(f"row.`{length}`")).cast(docs.schema[length].dataType) if length in docs.columns else None}
    return cut.select(*[(new[n] if n in new else F.col(f"row.`{n}`")).alias(n) for n in docs.columns])


def mixing_job(spark, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    taken = words_taken(spark.read.parquet(f"{folder}/documents.parquet"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")
