"""Competency reasoning over a knowledge -> competency -> position graph.

Rules, applied to every employee:

1. an employee holds a competency iff they hold all the knowledge it requires;
2. an employee may take a position iff they hold all the competencies it requires;
3. a held position whose required competencies the employee lacks is a violation.

A target without requirements is open to everybody. Requirement edges are
taken as given: an edge naming an unknown knowledge or competency id can never
be satisfied. Held knowledge only counts for ids the knowledge table knows.
The rules form two strata (knowledge -> competencies -> positions) with no
cycle, so one pass reaches the fixpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.operators.division import contains_all, missing_elements, missing_sets
from campusflow.operators.joins import keep_known, unknown_ends
from campusflow.operators.ranking import text_extreme_by_key
from campusflow.session import new_run_folder, stored
from campusflow.sources.tables import read_table

NO_KNOWLEDGE = "нет"
NO_REQUIREMENTS = "нет требований"
# Requirement edges added by default when re-inferring positions:
# position 4 requires competency 4, position 2 requires competency 1.
DEFAULT_EXTRA_EDGES = ((4, 4), (2, 1))


@dataclass(frozen=True)
class CompetencyGraph:
    knowledge: DataFrame
    competencies: DataFrame
    positions: DataFrame
    competency_knowledge: DataFrame
    position_competency: DataFrame
    staff_knowledge: DataFrame
    staff_positions: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str, with_positions: bool = True):
        names = ["knowledge", "competencies", "positions", "competency_knowledge",
                 "position_competency", "staff_knowledge"]
        tables = {n: read_table(spark, root, n) for n in names}
        held = read_table(spark, root, "staff_positions") if with_positions else None
        return cls(staff_positions=held, **tables)

    # Derived relations ------------------------------------------------------

    def employees(self) -> DataFrame:
        return self.staff_knowledge.select("employee_id").distinct()

    def knowledge_lines(self) -> DataFrame:
        """(employee_id, knowledge_id) with the id known to the knowledge table; lines may repeat."""
        return keep_known(self.staff_knowledge.select("employee_id", "knowledge_id"),
                          self.knowledge, "knowledge_id", "knowledge_id")

    def held_knowledge(self) -> DataFrame:
        return self.knowledge_lines().distinct()

    def holders(self) -> DataFrame:
        """Distinct (employee_id, position_id) held now, of known positions."""
        held = self.staff_positions.select("employee_id", "position_id").distinct()
        return keep_known(held, self.positions, "position_id", "position_id")

    def knowledge_requirements(self) -> DataFrame:
        return self.competency_knowledge.select("competency_id", "knowledge_id").distinct()

    def competency_requirements(self) -> DataFrame:
        return self.position_competency.select("position_id", "competency_id").distinct()


def employee_competencies(g: CompetencyGraph, subjects: DataFrame | None = None,
                          held: DataFrame | None = None) -> DataFrame:
    """Rule 1: (employee_id, competency_id) where all required knowledge is held.

    ``subjects`` are the employees asked about, by default those with a line in
    the knowledge table; ``held`` is what they know, by default the lines there.
    """
    if held is None:
        held = g.knowledge_lines()
        if subjects is not None:
            held = held.join(subjects.select("employee_id"), "employee_id", "left_semi")
    subjects = g.employees() if subjects is None else subjects
    return contains_all(held, g.knowledge_requirements(), subjects,
                        g.competencies, "employee_id", "competency_id", "knowledge_id")


def employee_positions(g: CompetencyGraph, held_competencies: DataFrame | None = None,
                       requirements: DataFrame | None = None,
                       subjects: DataFrame | None = None) -> DataFrame:
    """Rule 2: (employee_id, position_id) where all required competencies are held."""
    held = employee_competencies(g, subjects) if held_competencies is None else held_competencies
    subjects = g.employees() if subjects is None else subjects
    reqs = g.competency_requirements() if requirements is None else requirements
    return contains_all(held, reqs, subjects, g.positions, "employee_id", "position_id",
                        "competency_id")


def assignment_violations(g: CompetencyGraph, held_competencies: DataFrame | None = None) -> DataFrame:
    """Rule 3: held (employee, position) pairs with required competencies not held.

    Only the requirements of held positions are looked at. Position holders
    absent from the knowledge table hold no knowledge; the rules still apply to
    them. ``held_competencies`` must cover all position holders.
    """
    holders = g.holders()
    if held_competencies is None:
        held_competencies = employee_competencies(g, holders.select("employee_id"))
    return (holders.join(g.competency_requirements(), "position_id")
            .join(held_competencies, ["employee_id", "competency_id"], "left_anti")
            .groupBy("employee_id", "position_id").agg(F.count("*").alias("missing_count")))


def competency_gaps(g: CompetencyGraph) -> DataFrame:
    """(employee, competency not held, required knowledge not held)."""
    return missing_elements(g.held_knowledge(), g.knowledge_requirements(), g.employees(),
                            g.competencies, "employee_id", "competency_id", "knowledge_id")


def position_gaps(g: CompetencyGraph) -> DataFrame:
    """(employee, position not open, required competency not held)."""
    held = employee_competencies(g)
    return missing_elements(held, g.competency_requirements(), g.employees(), g.positions,
                            "employee_id", "position_id", "competency_id")


def position_knowledge(g: CompetencyGraph, competencies: DataFrame | None = None) -> DataFrame:
    """(position_id, knowledge_id): knowledge needed through the position's competencies.

    With ``competencies`` only through those listed there.
    """
    needed = g.competency_requirements()
    if competencies is not None:
        needed = keep_known(needed, competencies, "competency_id", "competency_id")
    return (needed.join(g.positions.select("position_id").distinct(), "position_id", "left_semi")
            .join(g.knowledge_requirements(), "competency_id")
            .select("position_id", "knowledge_id").distinct())


def knowledge_to_position(g: CompetencyGraph) -> DataFrame:
    """(employee, position, needed knowledge not held); positions needing nothing give none."""
    return missing_elements(g.held_knowledge(), position_knowledge(g), g.employees(),
                            g.positions, "employee_id", "position_id", "knowledge_id")


def knowledge_for_all_positions(g: CompetencyGraph) -> DataFrame:
    """Distinct knowledge needed by any position, with its name (NULL when unknown)."""
    names = g.knowledge.select("knowledge_id", "knowledge_name")
    return (position_knowledge(g).select("knowledge_id").distinct()
            .join(names, "knowledge_id", "left"))


def requirements_changed(g: CompetencyGraph,
                         extra: Sequence[tuple[int, int]] = DEFAULT_EXTRA_EDGES) -> DataFrame:
    """Rule 2 recomputed from scratch with extra (position, competency) edges."""
    spark = g.positions.sparkSession
    added = spark.createDataFrame(list(extra), "position_id bigint, competency_id bigint")
    reqs = g.competency_requirements().unionByName(added).distinct()
    return employee_positions(g, requirements=reqs)


def position_readiness(g: CompetencyGraph) -> DataFrame:
    """Per position: eligible employees, current holders, and holders who are eligible."""
    eligible = employee_positions(g).withColumn("__e", F.lit(True))
    holders = g.staff_positions.select("employee_id", "position_id").distinct()
    per_pair = (holders.withColumn("__h", F.lit(True))
                .join(eligible, ["employee_id", "position_id"], "full_outer"))
    counts = per_pair.groupBy("position_id").agg(
        F.count_if(F.col("__e")).alias("eligible"),
        F.count_if(F.col("__h")).alias("holders"),
        F.count_if(F.col("__e") & F.col("__h")).alias("eligible_holders"))
    return (g.positions.select("position_id").distinct().join(counts, "position_id", "left")
            .select("position_id",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("eligible", "holders", "eligible_holders")]))


def run_competency_rules(g: CompetencyGraph) -> DataFrame:
    """All facts of rules 1-3 as (relation, employee_id, target_id).

    Competencies are inferred once, for position holders too, and written; both
    other rules start from there.
    """
    everybody = g.employees().union(g.holders().select("employee_id")).distinct()
    competencies = stored(employee_competencies(g, everybody, g.knowledge_lines()), "employee_competencies")
    listed = competencies.join(g.employees(), "employee_id", "left_semi")

    def facts(relation: str, df: DataFrame, target: str) -> DataFrame:
        return df.select(F.lit(relation).alias("relation"), "employee_id", F.col(target).alias("target_id"))

    return (facts("holds_competency", listed, "competency_id")
            .unionByName(facts("may_take_position", employee_positions(g, listed), "position_id"))
            .unionByName(facts("violates_position", assignment_violations(g, competencies), "position_id")))


def training_plan(g: CompetencyGraph) -> DataFrame:
    """(employee_id, to_learn, newly_open) of everybody who holds a position without meeting it.

    ``to_learn`` is the knowledge they lack for those positions, as far as it
    can be learned; ``newly_open`` are the positions they may take once they
    know it, and could not before. Both are ascending and may be empty.
    """
    unmet = stored(assignment_violations(g).select("employee_id", "position_id"), "unmet_positions")
    who = unmet.select("employee_id").distinct()
    known = stored(g.held_knowledge().join(who, "employee_id", "left_semi"), "held_knowledge")
    useful = keep_known(position_knowledge(g, g.competencies), g.knowledge, "knowledge_id", "knowledge_id")
    lessons = stored(unmet.join(useful, "position_id").select("employee_id", "knowledge_id").distinct()
                     .join(known, ["employee_id", "knowledge_id"], "left_anti"), "lessons")

    def open_to(held: DataFrame) -> DataFrame:
        return employee_positions(g, employee_competencies(g, who, held), subjects=who)

    opened = open_to(known.unionByName(lessons)).join(open_to(known), ["employee_id", "position_id"], "left_anti")
    ids = lambda df, column, name: df.groupBy("employee_id").agg(F.array_sort(F.collect_set(column)).alias(name))
    rows = (who.join(ids(lessons, "knowledge_id", "to_learn"), "employee_id", "left")
            .join(ids(opened, "position_id", "newly_open"), "employee_id", "left"))
    return rows.select("employee_id", *[F.coalesce(c, F.array().cast("array<bigint>")).alias(c)
                                        for c in ("to_learn", "newly_open")])


def teaching_priorities(g: CompetencyGraph) -> DataFrame:
    """What teaching one piece of knowledge alone would open to staff, the most useful first.

    A competency is gained by the one piece that an employee lacks for it, and a
    position if that same piece is all they lack for each competency they miss.
    Only what opens something has a row.
    """
    lacking = missing_sets(g.held_knowledge(), g.knowledge_requirements(), g.employees(), g.competencies,
                           "employee_id", "competency_id", "knowledge_id").where(F.size("missing") == 1)
    one_short = stored(keep_known(lacking.select("employee_id", "competency_id", F.get("missing", F.lit(0)).alias("knowledge_id")),
                                  g.knowledge, "knowledge_id", "knowledge_id"), "one_short")
    by_employee = one_short.groupBy("employee_id").agg(
        F.map_from_entries(F.collect_list(F.struct("competency_id", "knowledge_id"))).alias("lesson"))
    blocked = missing_sets(employee_competencies(g), g.competency_requirements(), g.employees(), g.positions,
                           "employee_id", "position_id", "competency_id").where(F.size("missing") > 0)
    lesson = F.col("lesson")[F.get("missing", F.lit(0))]
    opened = (blocked.join(by_employee, "employee_id")
              .where(F.forall("missing", lambda c: F.col("lesson")[c].eqNullSafe(lesson)) & lesson.isNotNull())
              .groupBy(lesson.alias("knowledge_id")).agg(F.count("*").alias("new_positions")))
    gained = one_short.groupBy("knowledge_id").agg(F.count_distinct("employee_id").alias("learners"), F.count("*").alias("new_competencies"))
    order = Window.orderBy(F.desc("new_positions"), F.desc("new_competencies"), "knowledge_id")
    return (gained.join(opened, "knowledge_id", "left").join(g.knowledge, "knowledge_id").fillna(0, ["new_positions"])
            .select("knowledge_id", "knowledge_name", "learners", "new_competencies", "new_positions", F.row_number().over(order).alias("priority")))


def _names_in_id_order(sep: str = ", ") -> Column:
    """Names of the known (``__id``, ``__name``) rows in ascending id order, joined."""
    known = F.when(F.col("__id").isNotNull(), F.struct("__id", "__name"))
    ordered = F.array_sort(F.collect_set(known))
    return F.array_join(F.transform(ordered, lambda s: s["__name"]), sep)


def competency_requirements_report(g: CompetencyGraph) -> DataFrame:
    """Per competency: required ids (unknown included) and names of the known ones."""
    edges = g.knowledge_requirements()
    names = g.knowledge.select(F.col("knowledge_id").alias("__id"),
                               F.col("knowledge_name").alias("__name"))
    named = edges.join(names, F.col("knowledge_id") == F.col("__id"), "left")
    per = named.groupBy("competency_id").agg(
        F.array_sort(F.collect_set("knowledge_id")).alias("required_ids"),
        _names_in_id_order().alias("required_names"))
    return (g.competencies.select("competency_id", "competency_name")
            .join(per, "competency_id", "left")
            .select("competency_id", "competency_name",
                    F.coalesce("required_ids", F.array().cast("array<bigint>"))
                    .alias("required_ids"),
                    F.coalesce("required_names", F.lit("")).alias("required_names")))


def knowledge_map(g: CompetencyGraph) -> DataFrame:
    """Per employee: names of held knowledge in ascending id order, or 'нет'."""
    names = g.knowledge.select(F.col("knowledge_id").alias("__id"),
                               F.col("knowledge_name").alias("__name"))
    held = g.held_knowledge().join(names,
                                   F.col("knowledge_id") == F.col("__id"))
    per = held.groupBy("employee_id").agg(_names_in_id_order().alias("__names"))
    return (g.employees().join(per, "employee_id", "left")
            .select("employee_id",
                    F.coalesce(F.nullif("__names", F.lit("")), F.lit(NO_KNOWLEDGE))
                    .alias("knowledge_names")))


def position_requirements_report(g: CompetencyGraph) -> DataFrame:
    """Per position: names of required known competencies, and count of unknown ones."""
    edges = g.competency_requirements()
    names = g.competencies.select(F.col("competency_id").alias("__id"),
                                  F.col("competency_name").alias("__name")).distinct()
    named = edges.join(names, F.col("competency_id") == F.col("__id"), "left")
    per = named.groupBy("position_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("__id").isNotNull(),
                                          F.struct("__id", "__name")))).alias("__known"),
        F.count_distinct(F.when(F.col("__id").isNull(), F.col("competency_id")))
        .alias("unknown_required"))
    text = F.array_join(F.transform("__known", lambda s: s["__name"]), ", ")
    return (g.positions.select("position_id", "position_name")
            .join(per, "position_id", "left")
            .select("position_id", "position_name",
                    F.coalesce(F.nullif(text, F.lit("")), F.lit(NO_REQUIREMENTS))
                    .alias("required_names"),
                    F.coalesce("unknown_required", F.lit(0)).cast("bigint")
                    .alias("unknown_required")))


def specialist_profile(g: CompetencyGraph) -> DataFrame:
    """Per employee: a name, held knowledge ids, competency ids and open position ids."""
    comps = stored(employee_competencies(g), "employee_competencies")
    positions = employee_positions(g, held_competencies=comps)

    def ids(df: DataFrame, col: str, alias: str) -> DataFrame:
        return df.groupBy("employee_id").agg(F.array_sort(F.collect_set(col)).alias(alias))

    names = text_extreme_by_key(g.staff_knowledge, "employee_id", "full_name")
    out = (names.join(ids(g.knowledge_lines(), "knowledge_id", "knowledge_ids"), "employee_id",
                      "left")
           .join(ids(comps, "competency_id", "competency_ids"), "employee_id", "left")
           .join(ids(positions, "position_id", "position_ids"), "employee_id", "left"))
    empty = F.array().cast("array<bigint>")
    return out.select("employee_id", "full_name",
                      *[F.coalesce(c, empty).alias(c)
                        for c in ("knowledge_ids", "competency_ids", "position_ids")])


def conflicting_employee_names(staff_knowledge: DataFrame) -> DataFrame:
    """Employees carrying more than one exact spelling of their name."""
    return (staff_knowledge.groupBy("employee_id")
            .agg(F.array_sort(F.collect_set("full_name")).alias("names"))
            .filter(F.size("names") > 1))


def ontology_nodes(g: CompetencyGraph) -> DataFrame:
    """Node set: knowledge, competency, position and specialist nodes with labels."""
    def nodes(df, cls, id_col, label_col):
        return df.select(F.lit(cls).alias("node_class"), F.col(id_col).alias("node_id"),
                         F.col(label_col).alias("label"))

    specialists = text_extreme_by_key(g.staff_knowledge, "employee_id", "full_name")
    return (nodes(g.knowledge, "knowledge", "knowledge_id", "knowledge_name")
            .unionByName(nodes(g.competencies, "competency", "competency_id", "competency_name"))
            .unionByName(nodes(g.positions, "position", "position_id", "position_name"))
            .unionByName(nodes(specialists, "specialist", "employee_id", "full_name")))


def ontology_triples(g: CompetencyGraph) -> DataFrame:
    """Typed edges whose two ends exist: (subject_id, predicate, object_id)."""
    def triple(df, s, p, o):
        return df.select(F.col(s).alias("subject_id"), F.lit(p).alias("predicate"),
                         F.col(o).alias("object_id"))

    ck = keep_known(keep_known(g.knowledge_requirements(), g.competencies, "competency_id",
                               "competency_id"), g.knowledge, "knowledge_id", "knowledge_id")
    pc = keep_known(keep_known(g.competency_requirements(), g.positions, "position_id",
                               "position_id"), g.competencies, "competency_id", "competency_id")
    hk = g.held_knowledge()
    occ = (g.staff_positions.select("employee_id", "position_id").distinct()
           .join(g.employees(), "employee_id", "left_semi"))
    occ = keep_known(occ, g.positions, "position_id", "position_id")
    return (triple(ck, "competency_id", "requires_knowledge", "knowledge_id")
            .unionByName(triple(pc, "position_id", "requires_competency", "competency_id"))
            .unionByName(triple(hk, "employee_id", "has_knowledge", "knowledge_id"))
            .unionByName(triple(occ, "employee_id", "occupies", "position_id"))
            .distinct())


def ontology_problems(g: CompetencyGraph) -> DataFrame:
    """Bad edges and names: unknown ends, repeated edges, conflicting names."""
    def report(df, kind, owner, item, occurrences):
        return df.select(F.lit(kind).alias("kind"), F.col(owner).alias("owner_id"),
                         (F.col(item) if item else F.lit(None).cast("bigint")).alias("item_id"),
                         F.col(occurrences).cast("bigint").alias("occurrences"))

    def unknown(edges, nodes, owner, col, kind):
        bad = unknown_ends(edges, nodes, col, col)
        return report(bad.groupBy(owner, col).agg(F.count("*").alias("n")), kind, owner, col, "n")

    def repeated(edges, owner, item, kind):
        rep = edges.groupBy(owner, item).agg(F.count("*").alias("n")).filter("n > 1")
        return report(rep, kind, owner, item, "n")

    held = g.staff_knowledge.select("employee_id", "knowledge_id")
    names = (g.staff_knowledge.groupBy("employee_id")
             .agg(F.count_distinct("full_name").alias("__names"), F.count("*").alias("n"))
             .filter(F.col("__names") > 1))
    return (unknown(g.competency_knowledge, g.knowledge, "competency_id", "knowledge_id",
                    "unknown_knowledge")
            .unionByName(unknown(g.position_competency, g.competencies, "position_id",
                                 "competency_id", "unknown_competency"))
            .unionByName(unknown(held, g.knowledge, "employee_id", "knowledge_id",
                                 "unknown_held_knowledge"))
            .unionByName(repeated(g.competency_knowledge, "competency_id", "knowledge_id",
                                  "repeated_knowledge_edge"))
            .unionByName(repeated(g.position_competency, "position_id", "competency_id",
                                  "repeated_competency_edge"))
            .unionByName(report(names, "name_conflict", "employee_id", None, "n")))


def check_entity_ids(g: CompetencyGraph) -> None:
    """Fail on a NULL or repeated id in the knowledge, competency or position table."""
    for df, col in ((g.knowledge, "knowledge_id"), (g.competencies, "competency_id"),
                    (g.positions, "position_id")):
        row = df.agg(F.count_if(F.col(col).isNull()).alias("nulls"),
                     (F.count(col) - F.count_distinct(col)).alias("repeats")).first()
        if row["nulls"] or row["repeats"]:
            raise ValueError(f"{col}: {row['nulls']} NULL and {row['repeats']} repeated ids")


def load_ontology(g: CompetencyGraph, out_dir: str) -> DataFrame:
    """Check entity ids, write clean entity and edge tables and the problem report."""
    check_entity_ids(g)
    spark = g.knowledge.sparkSession
    for name, df in (("knowledge", g.knowledge), ("competencies", g.competencies),
                     ("positions", g.positions)):
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    g.knowledge_requirements().write.mode("errorifexists").parquet(
        f"{out_dir}/competency_knowledge")
    g.competency_requirements().write.mode("errorifexists").parquet(
        f"{out_dir}/position_competency")
    g.held_knowledge().write.mode("errorifexists").parquet(f"{out_dir}/staff_knowledge")
    ontology_problems(g).write.mode("errorifexists").parquet(f"{out_dir}/problems")
    return spark.read.parquet(f"{out_dir}/problems")


# Jobs over the tables under a folder -----------------------------------------

def _graph(spark: SparkSession, root: str) -> CompetencyGraph:
    return CompetencyGraph.read(spark, root)


def employee_competencies_job(spark, root):
    return employee_competencies(_graph(spark, root))


def employee_positions_job(spark, root):
    return employee_positions(_graph(spark, root))


def assignment_violations_job(spark, root):
    return assignment_violations(_graph(spark, root))


def competency_gaps_job(spark, root):
    return competency_gaps(_graph(spark, root))


def position_gaps_job(spark, root):
    return position_gaps(_graph(spark, root))


def knowledge_to_position_job(spark, root):
    return knowledge_to_position(_graph(spark, root))


def knowledge_for_all_positions_job(spark, root):
    return knowledge_for_all_positions(_graph(spark, root))


def requirements_changed_job(spark, root):
    return requirements_changed(_graph(spark, root))


def position_readiness_job(spark, root):
    return position_readiness(_graph(spark, root))


def run_competency_rules_job(spark, root):
    return run_competency_rules(_graph(spark, root))


def teaching_priorities_job(spark: SparkSession, root: str) -> DataFrame:
    return teaching_priorities(CompetencyGraph.read(spark, root, with_positions=False))


def training_plan_job(spark, root):
    return training_plan(_graph(spark, root))


def competency_requirements_job(spark, root):
    return competency_requirements_report(_graph(spark, root))


def knowledge_map_job(spark, root):
    return knowledge_map(_graph(spark, root))


def position_requirements_job(spark, root):
    return position_requirements_report(_graph(spark, root))


def specialist_profile_job(spark, root):
    return specialist_profile(_graph(spark, root))


def conflicting_employee_names_job(spark, root):
    return conflicting_employee_names(read_table(spark, root, "staff_knowledge"))


def ontology_nodes_job(spark, root):
    return ontology_nodes(_graph(spark, root))


def ontology_triples_job(spark, root):
    return ontology_triples(_graph(spark, root))


def load_ontology_job(spark, root):
    return load_ontology(_graph(spark, root), new_run_folder(spark, "load_ontology"))


# The same in DuckDB SQL, with the rules as double NOT EXISTS, for tests ----------

GRAPH_CTES = """
WITH emp AS (SELECT DISTINCT employee_id FROM staff_knowledge),
subj AS (SELECT employee_id FROM emp UNION SELECT employee_id FROM staff_positions),
held AS (SELECT DISTINCT s.employee_id, s.knowledge_id FROM staff_knowledge s
         WHERE s.knowledge_id IN (SELECT knowledge_id FROM knowledge)),
ck AS (SELECT DISTINCT competency_id, knowledge_id FROM competency_knowledge),
pc AS (SELECT DISTINCT position_id, competency_id FROM position_competency),
comps AS (SELECT DISTINCT competency_id FROM competencies),
poss AS (SELECT DISTINCT position_id FROM positions),
ec AS (
  SELECT e.employee_id, c.competency_id FROM subj e, comps c
  WHERE NOT EXISTS (
    SELECT 1 FROM ck WHERE ck.competency_id = c.competency_id AND NOT EXISTS (
      SELECT 1 FROM held h WHERE h.employee_id = e.employee_id
                             AND h.knowledge_id = ck.knowledge_id))),
ep AS (
  SELECT e.employee_id, p.position_id FROM emp e, poss p
  WHERE NOT EXISTS (
    SELECT 1 FROM pc WHERE pc.position_id = p.position_id AND NOT EXISTS (
      SELECT 1 FROM ec WHERE ec.employee_id = e.employee_id
                         AND ec.competency_id = pc.competency_id)))
"""

EMPLOYEE_COMPETENCIES_SQL = GRAPH_CTES + """
SELECT employee_id, competency_id FROM ec WHERE employee_id IN (SELECT employee_id FROM emp)
"""

EMPLOYEE_POSITIONS_SQL = GRAPH_CTES + "SELECT employee_id, position_id FROM ep"

ASSIGNMENT_VIOLATIONS_SQL = GRAPH_CTES + """
, sp AS (SELECT DISTINCT employee_id, position_id FROM staff_positions
         WHERE position_id IN (SELECT position_id FROM poss))
SELECT sp.employee_id, sp.position_id, COUNT(*) AS missing_count
FROM sp JOIN pc ON pc.position_id = sp.position_id
WHERE NOT EXISTS (SELECT 1 FROM ec WHERE ec.employee_id = sp.employee_id
                                     AND ec.competency_id = pc.competency_id)
GROUP BY sp.employee_id, sp.position_id
"""

COMPETENCY_GAPS_SQL = GRAPH_CTES + """
SELECT e.employee_id, ck.competency_id, ck.knowledge_id FROM emp e, ck
WHERE ck.competency_id IN (SELECT competency_id FROM comps)
  AND NOT EXISTS (SELECT 1 FROM held h WHERE h.employee_id = e.employee_id
                                         AND h.knowledge_id = ck.knowledge_id)
"""

POSITION_GAPS_SQL = GRAPH_CTES + """
SELECT e.employee_id, pc.position_id, pc.competency_id FROM emp e, pc
WHERE pc.position_id IN (SELECT position_id FROM poss)
  AND NOT EXISTS (SELECT 1 FROM ec WHERE ec.employee_id = e.employee_id
                                     AND ec.competency_id = pc.competency_id)
"""

KNOWLEDGE_TO_POSITION_SQL = GRAPH_CTES + """
, pk AS (SELECT DISTINCT pc.position_id, ck.knowledge_id FROM pc JOIN ck USING (competency_id)
         WHERE pc.position_id IN (SELECT position_id FROM poss))
SELECT e.employee_id, pk.position_id, pk.knowledge_id FROM emp e, pk
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.employee_id = e.employee_id
                                       AND h.knowledge_id = pk.knowledge_id)
"""

KNOWLEDGE_FOR_ALL_POSITIONS_SQL = GRAPH_CTES + """
, needed AS (SELECT DISTINCT ck.knowledge_id FROM pc JOIN ck USING (competency_id)
             WHERE pc.position_id IN (SELECT position_id FROM poss))
SELECT n.knowledge_id, k.knowledge_name FROM needed n
LEFT JOIN knowledge k ON k.knowledge_id = n.knowledge_id
"""

REQUIREMENTS_CHANGED_SQL = GRAPH_CTES.replace(
    "pc AS (SELECT DISTINCT position_id, competency_id FROM position_competency)",
    "pc AS (SELECT DISTINCT position_id, competency_id FROM (SELECT position_id, competency_id "
    "FROM position_competency UNION ALL SELECT 4, 4 UNION ALL SELECT 2, 1))"
) + "SELECT employee_id, position_id FROM ep"

POSITION_READINESS_SQL = GRAPH_CTES + """
SELECT p.position_id,
  (SELECT COUNT(*) FROM ep WHERE ep.position_id = p.position_id) AS eligible,
  (SELECT COUNT(DISTINCT employee_id) FROM staff_positions s
    WHERE s.position_id = p.position_id) AS holders,
  (SELECT COUNT(DISTINCT s.employee_id) FROM staff_positions s JOIN ep
     ON ep.employee_id = s.employee_id AND ep.position_id = s.position_id
    WHERE s.position_id = p.position_id) AS eligible_holders
FROM poss p
"""

RUN_COMPETENCY_RULES_SQL = ASSIGNMENT_VIOLATIONS_SQL.replace(
    "SELECT sp.employee_id, sp.position_id, COUNT(*) AS missing_count",
    "SELECT DISTINCT 'violates_position' AS relation, sp.employee_id, sp.position_id AS target_id"
).replace("GROUP BY sp.employee_id, sp.position_id", "") + """
UNION ALL SELECT 'holds_competency', employee_id, competency_id FROM ec
  WHERE employee_id IN (SELECT employee_id FROM emp)
UNION ALL SELECT 'may_take_position', employee_id, position_id FROM ep
"""

COMPETENCY_REQUIREMENTS_SQL = """
WITH ck AS (SELECT DISTINCT competency_id, knowledge_id FROM competency_knowledge)
SELECT c.competency_id, c.competency_name,
  COALESCE((SELECT list_sort(list(ck.knowledge_id)) FROM ck
            WHERE ck.competency_id = c.competency_id), []) AS required_ids,
  COALESCE((SELECT string_agg(k.knowledge_name, ', ' ORDER BY k.knowledge_id)
            FROM ck JOIN knowledge k ON k.knowledge_id = ck.knowledge_id
            WHERE ck.competency_id = c.competency_id), '') AS required_names
FROM competencies c
"""

KNOWLEDGE_MAP_SQL = """
WITH emp AS (SELECT DISTINCT employee_id FROM staff_knowledge),
held AS (SELECT DISTINCT s.employee_id, s.knowledge_id FROM staff_knowledge s
         WHERE s.knowledge_id IN (SELECT knowledge_id FROM knowledge))
SELECT e.employee_id,
  COALESCE((SELECT string_agg(k.knowledge_name, ', ' ORDER BY k.knowledge_id)
            FROM held h JOIN knowledge k ON k.knowledge_id = h.knowledge_id
            WHERE h.employee_id = e.employee_id), 'нет') AS knowledge_names
FROM emp e
"""

POSITION_REQUIREMENTS_SQL = """
WITH pc AS (SELECT DISTINCT position_id, competency_id FROM position_competency)
SELECT p.position_id, p.position_name,
  COALESCE((SELECT string_agg(c.competency_name, ', ' ORDER BY c.competency_id)
            FROM pc JOIN competencies c ON c.competency_id = pc.competency_id
            WHERE pc.position_id = p.position_id), 'нет требований') AS required_names,
  (SELECT COUNT(*) FROM pc WHERE pc.position_id = p.position_id
     AND pc.competency_id NOT IN (SELECT competency_id FROM competencies)) AS unknown_required
FROM positions p
"""

SPECIALIST_PROFILE_SQL = GRAPH_CTES + """
SELECT e.employee_id,
  (SELECT MIN(full_name) FROM staff_knowledge s WHERE s.employee_id = e.employee_id) AS full_name,
  COALESCE((SELECT list_sort(list(knowledge_id)) FROM held h
            WHERE h.employee_id = e.employee_id), []) AS knowledge_ids,
  COALESCE((SELECT list_sort(list(competency_id)) FROM ec
            WHERE ec.employee_id = e.employee_id), []) AS competency_ids,
  COALESCE((SELECT list_sort(list(position_id)) FROM ep
            WHERE ep.employee_id = e.employee_id), []) AS position_ids
FROM emp e
"""

CONFLICTING_EMPLOYEE_NAMES_SQL = """
SELECT employee_id, list_sort(list(DISTINCT full_name)) AS names FROM staff_knowledge
GROUP BY employee_id HAVING COUNT(DISTINCT full_name) > 1
"""

ONTOLOGY_NODES_SQL = """
SELECT 'knowledge' AS node_class, knowledge_id AS node_id, knowledge_name AS label FROM knowledge
UNION ALL SELECT 'competency', competency_id, competency_name FROM competencies
UNION ALL SELECT 'position', position_id, position_name FROM positions
UNION ALL SELECT 'specialist', employee_id, MIN(full_name) FROM staff_knowledge GROUP BY employee_id
"""

ONTOLOGY_TRIPLES_SQL = """
SELECT DISTINCT competency_id AS subject_id, 'requires_knowledge' AS predicate,
       knowledge_id AS object_id FROM competency_knowledge
WHERE competency_id IN (SELECT competency_id FROM competencies)
  AND knowledge_id IN (SELECT knowledge_id FROM knowledge)
UNION
SELECT DISTINCT position_id, 'requires_competency', competency_id FROM position_competency
WHERE position_id IN (SELECT position_id FROM positions)
  AND competency_id IN (SELECT competency_id FROM competencies)
UNION
SELECT DISTINCT employee_id, 'has_knowledge', knowledge_id FROM staff_knowledge
WHERE knowledge_id IN (SELECT knowledge_id FROM knowledge)
UNION
SELECT DISTINCT employee_id, 'occupies', position_id FROM staff_positions
WHERE employee_id IN (SELECT employee_id FROM staff_knowledge)
  AND position_id IN (SELECT position_id FROM positions)
"""

LOAD_ONTOLOGY_SQL = """
SELECT 'unknown_knowledge' AS kind, competency_id AS owner_id, knowledge_id AS item_id,
       COUNT(*) AS occurrences
FROM competency_knowledge WHERE knowledge_id NOT IN (SELECT knowledge_id FROM knowledge)
GROUP BY competency_id, knowledge_id
UNION ALL
SELECT 'unknown_competency', position_id, competency_id, COUNT(*) FROM position_competency
WHERE competency_id NOT IN (SELECT competency_id FROM competencies)
GROUP BY position_id, competency_id
UNION ALL
SELECT 'unknown_held_knowledge', employee_id, knowledge_id, COUNT(*) FROM staff_knowledge
WHERE knowledge_id IS NOT NULL AND knowledge_id NOT IN (SELECT knowledge_id FROM knowledge)
GROUP BY employee_id, knowledge_id
UNION ALL
SELECT 'repeated_knowledge_edge', competency_id, knowledge_id, COUNT(*) FROM competency_knowledge
GROUP BY competency_id, knowledge_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'repeated_competency_edge', position_id, competency_id, COUNT(*) FROM position_competency
GROUP BY position_id, competency_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'name_conflict', employee_id, NULL, COUNT(*) FROM staff_knowledge
GROUP BY employee_id HAVING COUNT(DISTINCT full_name) > 1
"""
