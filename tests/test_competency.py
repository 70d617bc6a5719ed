"""Competency rules and reports against SQL over the same tables (double NOT EXISTS)."""

import pytest

from campusflow.operators.division import contains_all, missing_elements
from campusflow.plans import competency as cp
from helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

CASES = [
    (cp.employee_competencies_job, cp.EMPLOYEE_COMPETENCIES_SQL),
    (cp.employee_positions_job, cp.EMPLOYEE_POSITIONS_SQL),
    (cp.assignment_violations_job, cp.ASSIGNMENT_VIOLATIONS_SQL),
    (cp.competency_gaps_job, cp.COMPETENCY_GAPS_SQL),
    (cp.position_gaps_job, cp.POSITION_GAPS_SQL),
    (cp.knowledge_to_position_job, cp.KNOWLEDGE_TO_POSITION_SQL),
    (cp.knowledge_for_all_positions_job, cp.KNOWLEDGE_FOR_ALL_POSITIONS_SQL),
    (cp.requirements_changed_job, cp.REQUIREMENTS_CHANGED_SQL),
    (cp.position_readiness_job, cp.POSITION_READINESS_SQL),
    (cp.run_competency_rules_job, cp.RUN_COMPETENCY_RULES_SQL),
    (cp.competency_requirements_job, cp.COMPETENCY_REQUIREMENTS_SQL),
    (cp.knowledge_map_job, cp.KNOWLEDGE_MAP_SQL),
    (cp.position_requirements_job, cp.POSITION_REQUIREMENTS_SQL),
    (cp.specialist_profile_job, cp.SPECIALIST_PROFILE_SQL),
    (cp.conflicting_employee_names_job, cp.CONFLICTING_EMPLOYEE_NAMES_SQL),
    (cp.ontology_nodes_job, cp.ONTOLOGY_NODES_SQL),
    (cp.ontology_triples_job, cp.ONTOLOGY_TRIPLES_SQL),
    (cp.load_ontology_job, cp.LOAD_ONTOLOGY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(rows_of_spark(job(spark, root)), rows_of_sql(duck(root), sql))


def test_division_with_a_common_element_and_targets_without_requirements(spark):
    """Nearly every subject holds element 1, and most targets require nothing."""
    have = {(s, e) for s in range(300) for e in range(1, 6) if e == 1 and s % 50 or (s * e) % 7 == 0}
    requires = {(t, e) for t in range(5) for e in range(1, t + 2)} | {(5, 99)}
    subjects, targets = range(302), range(60)
    pairs = lambda rows, a, b: spark.createDataFrame([*rows, *list(rows)[:20]], f"{a} bigint, {b} bigint")
    ids = lambda values, name: spark.createDataFrame([(v,) for v in values], f"{name} bigint")
    given = (pairs(have, "s", "e"), pairs(requires, "t", "e"), ids(subjects, "s"), ids(targets, "t"), "s", "t", "e")
    missing = {(s, t, e) for s in subjects for t, e in requires if (s, e) not in have}
    lacking = {(s, t) for s, t, _ in missing}
    found = rows_of_spark(contains_all(*given))
    assert set(found) == {(s, t) for s in subjects for t in targets} - lacking and len(found) == len(set(found))
    found = rows_of_spark(missing_elements(*given))
    assert set(found) == missing and len(found) == len(missing)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_training_plan_follows_from_the_rules(spark, folder):
    con = duck(data_dir(folder))
    violations = rows_of_sql(con, cp.ASSIGNMENT_VIOLATIONS_SQL)
    ck, pc, held = ({tuple(r) for r in rows_of_sql(con, sql)} for sql in (
        "SELECT competency_id, knowledge_id FROM competency_knowledge", "SELECT position_id, competency_id FROM position_competency",
        "SELECT employee_id, knowledge_id FROM staff_knowledge"))
    known, competencies, positions = ({r[0] for r in rows_of_sql(con, f"SELECT * FROM {t}")} for t in ("knowledge", "competencies", "positions"))

    def opened(knows: set) -> set:
        holds = {c for c in competencies if {k for x, k in ck if x == c} <= knows}
        return {p for p in positions if {c for x, c in pc if x == p} <= holds}

    want = []
    for who in {r[0] for r in violations}:
        knows = {k for e, k in held if e == who} & known
        useful = {k for e, p, _ in violations if e == who for x, c in pc if x == p and c in competencies for y, k in ck if y == c} & known
        want.append((who, tuple(sorted(useful - knows)), tuple(sorted(opened(knows | useful) - opened(knows)))))
    assert want and sorted(rows_of_spark(cp.training_plan_job(spark, data_dir(folder)))) == sorted(want)


def test_small_graph_with_known_answers(spark):
    """Seven employees, eight competencies and five positions, worked out by hand."""
    needs = {1: [1, 2, 3], 2: [4, 5], 3: [1, 4, 5], 4: [5, 6, 7], 5: [1, 9], 6: [8, 9], 7: [4, 10], 8: [4, 5]}
    asks = {1: [2, 3], 2: [2, 3], 3: [5], 4: [2], 5: [3]}
    knows = {1: [1, 4, 5], 2: [1, 4, 5], 3: [1, 2, 9], 4: [5, 6, 7], 5: [5, 6, 7], 6: [4, 5, 10], 7: [1, 2, 3]}
    edges = lambda of: [(a, b) for a, bs in of.items() for b in bs]
    nodes = lambda n, name: spark.createDataFrame([(i, f"{name} {i}") for i in range(1, n + 1)], f"{name}_id bigint, {name}_name string")
    g = cp.CompetencyGraph(
        nodes(10, "knowledge"), nodes(8, "competency"), nodes(5, "position"),
        spark.createDataFrame(edges(needs), "competency_id bigint, knowledge_id bigint"),
        spark.createDataFrame(edges(asks), "position_id bigint, competency_id bigint"),
        spark.createDataFrame([(e, str(e), k) for e, k in edges(knows)], "employee_id bigint, full_name string, knowledge_id bigint"),
        spark.createDataFrame([(1, 1), (5, 5), (5, 5), (7, 4)], "employee_id bigint, position_id bigint"))
    competencies = {1: [2, 3, 8], 2: [2, 3, 8], 3: [5], 4: [4], 5: [4], 6: [2, 7, 8], 7: [1]}
    assert sorted(rows_of_spark(cp.employee_competencies(g))) == edges(competencies)
    assert sorted(rows_of_spark(cp.employee_positions(g))) == edges({1: [1, 2, 4, 5], 2: [1, 2, 4, 5], 3: [3], 6: [4]})
    # Once position 4 also asks for competency 4, nobody may take it.
    assert sorted(rows_of_spark(cp.requirements_changed(g, [(4, 4)]))) == edges({1: [1, 2, 5], 2: [1, 2, 5], 3: [3]})
    assert sorted(rows_of_spark(cp.assignment_violations(g))) == [(5, 5, 1), (7, 4, 1)]
    assert {k for e, p, k in rows_of_spark(cp.knowledge_to_position(g)) if (e, p) == (5, 5)} == {1, 4}
    assert cp.competency_gaps(g).count() == 79 and cp.position_gaps(g).count() == 33
    assert sorted(rows_of_spark(cp.training_plan(g))) == [(5, (1, 4), (1, 2, 4, 5)), (7, (4, 5), (1, 2, 4, 5))]
