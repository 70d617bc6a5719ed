"""Conclusions that follow changed requirements, against all rules applied anew in SQL."""

import pytest

from campusflow.plans import competency as cp
from campusflow.plans import conclusions as cn
from campusflow.sources.store import Store
from helpers import data_dir, duck, rows_of_spark, rows_of_sql


def conclusions(root: str, knowledge_edges: set | None = None, competency_edges: set | None = None) -> set:
    """All facts by SQL, with other requirements if given."""
    con = duck(root)
    for table, edges, columns in (("competency_knowledge", knowledge_edges, "competency_id, knowledge_id"),
                                  ("position_competency", competency_edges, "position_id, competency_id")):
        if edges is not None:
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM (VALUES {', '.join(map(str, edges))}) t({columns})")
    return set(rows_of_sql(con, cp.RUN_COMPETENCY_RULES_SQL))


def edges_of(root: str) -> tuple[set, set]:
    con = duck(root)
    return set(rows_of_sql(con, "SELECT * FROM competency_knowledge")), set(rows_of_sql(con, "SELECT * FROM position_competency"))


def impact(before: set, after: set) -> set:
    return {(*f, "gained") for f in after - before} | {(*f, "lost") for f in before - after}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unknown_requirements_go_and_new_ones_come(spark, folder):
    root = data_dir(folder)
    ck, pc = edges_of(root)
    con = duck(root)
    knowledge, competencies = ({r[0] for r in rows_of_sql(con, f"SELECT * FROM {t}")} for t in ("knowledge", "competencies"))
    after = conclusions(root, {e for e in ck if e[1] in knowledge}, {e for e in pc if e[1] in competencies} | {(4, 4), (2, 1)})
    found = rows_of_spark(cn.requirement_change_impact_job(spark, root))
    want = impact(conclusions(root), after)
    assert set(found) == want and len(found) == len(want) > 0


def test_conclusions_stay_right_over_many_changes(spark, tmp_path):
    """Targets lose all requirements and get others; repeated and opposite changes do nothing."""
    root = data_dir("sf0.001")
    g, store = cp.CompetencyGraph.read(spark, root), Store(spark, str(tmp_path))
    cn.draw_conclusions(store, g)
    ck, pc = edges_of(root)
    now = conclusions(root)
    assert set(rows_of_spark(cn.facts(store, g))) == now
    table = lambda edges: spark.createDataFrame([*edges, *edges], cn.EDGES)
    free, most = {e for e in ck if e[0] <= 6}, {e for e in pc if e[0] % 2}
    steps = [(set(), free, set(), most), ({(1, 1), (2, 9999)}, {(3, 3)}, {(1, 2), (30, 5)}, {(1, 2)}), (free, set(), most, set())]
    for more_ck, less_ck, more_pc, less_pc in steps:
        ck, pc = (ck - less_ck) | more_ck, (pc - less_pc) | more_pc
        found = rows_of_spark(cn.change_requirements(store, g, {cn.COMPETENCIES: table(more_ck), cn.POSITIONS: table(more_pc)},
                                                     {cn.COMPETENCIES: table(less_ck), cn.POSITIONS: table(less_pc)}))
        after = conclusions(root, ck, pc)
        assert set(found) == impact(now, after) and len(found) == len(set(found))
        now = after
    assert set(rows_of_spark(cn.facts(store, g))) == now
