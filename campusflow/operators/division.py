"""Relational division: which subjects hold every element a target requires.

The held elements are gathered into one set per subject, which is the only
shuffle of the held edges: an element that most subjects hold makes no task
larger than another. Everything after it works on the rows of one subject, as
long as the planner finds the requirement graph small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks into which requirement lists are dealt when every subject meets every list.
BLOCKS = 16


def element_sets(have: DataFrame, subjects: DataFrame, who: str, element: str) -> DataFrame:
    """(who, __held): the distinct elements of every subject; an empty set when it has none."""
    nothing = subjects.select(who, F.lit(None).cast(have.schema[element].dataType).alias(element))
    return (have.select(who, element).unionByName(nothing)
            .groupBy(who).agg(F.collect_set(element).alias("__held")))


def contains_all(have: DataFrame, requires: DataFrame, subjects: DataFrame, targets: DataFrame,
                 who: str, target: str, element: str) -> DataFrame:
    """(who, target) pairs where the subject holds every element the target requires.

    ``have``: (who, element) held edges of the subjects; ``requires``: (target,
    element) requirement edges; repeats count once in both. ``subjects`` and
    ``targets`` list all of them, as a target with no edge is open to everybody.

    Held elements meet the requirements that name them, and a pair counts when
    it has met as many as the target has. NULL stands for "requires nothing":
    every subject holds it, and it is all that a target without edges needs.
    """
    edges = requires.filter(F.col(element).isNotNull()).select(target, element).distinct()
    needed = targets.select(target).distinct().join(edges, target, "left").select(
        target, F.col(element).alias("__needed"))
    sizes = needed.groupBy(target).agg(F.count("*").alias("__size"))
    held = element_sets(have, subjects, who, element).select(
        who, F.explode(F.concat("__held", F.array(F.lit(None)))).alias("__element"))
    met = held.join(needed.join(sizes, target), F.col("__element").eqNullSafe(F.col("__needed")))
    return (met.groupBy(who, target, "__size").agg(F.count("*").alias("__met"))
            .filter(F.col("__met") == F.col("__size")).select(who, target))


def missing_sets(have: DataFrame, requires: DataFrame, subjects: DataFrame,
                 targets: DataFrame, who: str, target: str, element: str) -> DataFrame:
    """(who, target, missing): the required elements that the subject lacks, for targets that require any.

    The result has a row per subject and target, so every subject has to meet
    every such target. The targets are dealt to blocks and the subjects go to
    each block.
    """
    lists = (requires.filter(F.col(element).isNotNull())
             .join(targets.select(target), target, "left_semi")
             .groupBy(target).agg(F.collect_set(element).alias("__needed"))
             .withColumn("__block", F.pmod(F.xxhash64(target), F.lit(BLOCKS)).cast("int")))
    sets = element_sets(have, subjects, who, element).withColumn(
        "__block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    return sets.join(lists, "__block").select(who, target, F.array_except("__needed", "__held").alias("missing"))


def missing_elements(have: DataFrame, requires: DataFrame, subjects: DataFrame,
                     targets: DataFrame, who: str, target: str, element: str) -> DataFrame:
    """(who, target, element) for every required element the subject lacks."""
    return missing_sets(have, requires, subjects, targets, who, target, element).select(
        who, target, F.explode("missing").alias(element))
