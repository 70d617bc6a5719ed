"""Conclusions about employees that follow changes of the requirements.

Per employee and target the store holds how many of the target's requirements
are met. A changed requirement touches only the counts of those who hold what it
names, and a conclusion holds as long as the count equals the number of
requirements. So conclusions are withdrawn and drawn without applying the rules
to everybody again. The rules are those of :mod:`campusflow.plans.competency`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.operators.joins import unknown_ends
from campusflow.plans.competency import DEFAULT_EXTRA_EDGES, CompetencyGraph
from campusflow.session import new_run_folder, stored
from campusflow.sources.store import Store, Version

EDGES = T.StructType([T.StructField("target_id", T.LongType()), T.StructField("element_id", T.LongType())])
COUNTS = T.StructType([T.StructField(c, T.LongType()) for c in ("employee_id", "target_id", "met")])
PAIR = ["employee_id", "target_id"]


@dataclass(frozen=True)
class Rule:
    """Who holds all that a target requires. ``edges`` and ``counts`` name its tables in the store."""

    relation: str
    edges: str
    counts: str


COMPETENCIES = Rule("holds_competency", "competency_knowledge", "met_knowledge")
POSITIONS = Rule("may_take_position", "position_competency", "met_competencies")


def _requirements(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """(target_id, element_id), each once; a target that requires nothing requires NULL, which everybody holds."""
    return targets.toDF("target_id").distinct().join(edges.toDF("target_id", "element_id").distinct(), "target_id", "left")


def _with_nothing(held: DataFrame, everybody: DataFrame) -> DataFrame:
    return held.toDF("employee_id", "element_id").unionByName(everybody.select("employee_id", F.lit(None).cast("bigint").alias("element_id")))


def _meet(held: DataFrame, edges: DataFrame) -> DataFrame:
    """Held elements beside the requirements that name them."""
    return held.join(edges.withColumnRenamed("element_id", "needed"), F.col("element_id").eqNullSafe(F.col("needed"))).drop("needed")


def _sizes(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy("target_id").agg(F.count("*").alias(name))


def _holders(counts: DataFrame, edges: DataFrame) -> DataFrame:
    return counts.join(_sizes(edges, "size"), "target_id").where("met = size").select(*PAIR)


def _everybody(g: CompetencyGraph) -> DataFrame:
    return g.employees().union(g.holders().select("employee_id")).distinct()


def draw_conclusions(store: Store, g: CompetencyGraph) -> Version:
    """Apply the rules to everybody and store the requirements and the counts."""
    before, everybody = store.current(), stored(_everybody(g), "everybody")
    held, tables = g.held_knowledge(), {}
    for rule, edges, targets in ((COMPETENCIES, g.knowledge_requirements(), g.competencies.select("competency_id")),
                                 (POSITIONS, g.competency_requirements(), g.positions.select("position_id"))):
        edges = stored(_requirements(edges, targets), "requirements")
        counts = _meet(_with_nothing(held, everybody), edges).groupBy(*PAIR).agg(F.count("*").alias("met"))
        tables |= {rule.edges: store.write_part(edges, before), rule.counts: store.write_buckets(counts, before, ["target_id"], ["employee_id"])}
        held = _holders(store.read(rule.counts, COUNTS, Version(tables=tables)), edges)
    return store.publish(before, tables, replace=tables)


def facts(store: Store, g: CompetencyGraph, version: Version | None = None) -> DataFrame:
    """(relation, employee_id, target_id): all conclusions as they stand, violations by position holders included."""
    version = version or store.current()
    holders = {rule: _holders(store.read(rule.counts, COUNTS, version), store.read(rule.edges, EDGES, version)) for rule in (COMPETENCIES, POSITIONS)}
    violated = g.holders().toDF(*PAIR).join(holders[POSITIONS], PAIR, "left_anti").withColumn("relation", F.lit("violates_position"))
    drawn = [df.join(g.employees(), "employee_id", "left_semi").withColumn("relation", F.lit(rule.relation)) for rule, df in holders.items()]
    return drawn[0].unionByName(drawn[1]).unionByName(violated).select("relation", *PAIR)


def _follow(store: Store, before: Version, rule: Rule, held: DataFrame, held_changes: DataFrame | None,
            edges: DataFrame) -> tuple[dict[int, str | None], DataFrame]:
    """Bring a rule's counts up to date; returns the parts written and the (employee_id, target_id, change) that follow.

    ``held`` is what everybody held before, ``held_changes`` what they gained (1)
    and lost (-1) since, and ``edges`` are the requirements from now on.
    """
    old_edges = store.read(rule.edges, EDGES, before)
    changed = stored(edges.subtract(old_edges).withColumn("change", F.lit(1)).union(
        old_edges.subtract(edges).withColumn("change", F.lit(-1))), "changed_requirements")
    met = _meet(held, changed)
    if held_changes is not None:
        met = met.unionByName(_meet(held_changes, edges))
    delta = stored(met.groupBy(*PAIR).agg(F.sum("change").alias("delta")), "changed_counts")
    parts = store.buckets_of(delta.select("target_id").union(changed.select("target_id")).distinct(), before, ["target_id"])
    counts = store.read(rule.counts, COUNTS, before, parts).join(delta, PAIR, "full_outer").select(
        *PAIR, F.coalesce("met", F.lit(0)).alias("was"), (F.coalesce("met", F.lit(0)) + F.coalesce("delta", F.lit(0))).alias("met"))
    counts = stored(counts, "counts")
    written = dict.fromkeys(parts) | store.write_buckets(counts.where("met > 0").select(*PAIR, "met"), before, ["target_id"], ["employee_id"])
    sizes = _sizes(old_edges, "old_size").join(_sizes(edges, "size"), "target_id", "full_outer")
    held_now, held_before = (F.coalesce(F.col(a) == F.col(b), F.lit(False)) for a, b in (("met", "size"), ("was", "old_size")))
    changes = counts.join(sizes, "target_id").where(held_now != held_before).select(*PAIR, F.when(held_now, 1).otherwise(-1).alias("change"))
    return written, stored(changes, "changed_conclusions")


def _changed_edges(edges: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """The edges without the removed and with the added ones; one in both lists is in place."""
    return edges.where("element_id IS NOT NULL").subtract(removed.toDF(*edges.columns)).union(added.toDF(*edges.columns)).distinct()


def change_requirements(store: Store, g: CompetencyGraph, added: dict[Rule, DataFrame], removed: dict[Rule, DataFrame]) -> DataFrame:
    """Change requirements and bring all conclusions up to date, in one version of the store.

    Takes (target, element) edges by rule. Returns (relation, employee_id,
    target_id, change) of every conclusion 'gained' or 'lost'; a gained
    'violates_position' is a new violation. Adding an edge that exists, or
    removing one that doesn't, changes nothing.
    """
    before, everybody = store.current(), stored(_everybody(g), "everybody")
    nothing = store.spark.createDataFrame([], EDGES)
    tables, changes, held, held_changes = {}, {}, g.held_knowledge(), None
    for rule, targets in ((COMPETENCIES, g.competencies.select("competency_id")), (POSITIONS, g.positions.select("position_id"))):
        kept = store.read(rule.edges, EDGES, before)
        edges = stored(_requirements(_changed_edges(kept, added.get(rule, nothing), removed.get(rule, nothing)), targets), "requirements")
        counts, changes[rule] = _follow(store, before, rule, _with_nothing(held, everybody), held_changes, edges)
        tables |= {rule.edges: dict.fromkeys(before.tables[rule.edges]) | store.write_part(edges, before), rule.counts: counts}
        held = _holders(store.read(rule.counts, COUNTS, before), kept)
        held_changes = changes[rule].withColumnRenamed("target_id", "element_id")
    store.publish(before, tables)
    violations = changes[POSITIONS].join(g.holders().toDF(*PAIR), PAIR, "left_semi").select(
        F.lit("violates_position").alias("relation"), *PAIR, (-F.col("change")).alias("change"))
    drawn = [df.join(g.employees(), "employee_id", "left_semi").select(F.lit(rule.relation).alias("relation"), *PAIR, "change")
             for rule, df in changes.items()]
    return drawn[0].union(drawn[1]).union(violations).withColumn("change", F.when(F.col("change") > 0, "gained").otherwise("lost"))


def requirement_change_impact_job(spark: SparkSession, root: str,
                                  added_positions: Sequence[tuple[int, int]] = DEFAULT_EXTRA_EDGES) -> DataFrame:
    """What employees gain and lose if requirements of unknown ids go and a few new ones come."""
    g = CompetencyGraph.read(spark, root)
    store = Store(spark, new_run_folder(spark, "requirement_changes"))
    draw_conclusions(store, g)
    unknown = {COMPETENCIES: unknown_ends(g.knowledge_requirements(), g.knowledge, "knowledge_id", "knowledge_id"),
               POSITIONS: unknown_ends(g.competency_requirements(), g.competencies, "competency_id", "competency_id")}
    return change_requirements(store, g, {POSITIONS: spark.createDataFrame(list(added_positions), EDGES)}, unknown)
