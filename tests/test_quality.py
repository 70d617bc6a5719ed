"""Data-quality reports against SQL over the same tables."""

import pytest

from campusflow.plans import quality
from helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

CASES = [
    (quality.dq_duplicates_job, quality.DQ_DUPLICATES_SQL),
    (quality.dq_nulls_job, quality.DQ_NULLS_SQL),
    (quality.dq_orphans_job, quality.DQ_ORPHANS_SQL),
    (quality.dq_domain_job, quality.DQ_DOMAIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(rows_of_spark(job(spark, root)), rows_of_sql(duck(root), sql))
