"""Every archive job against its DuckDB reference SQL, on the small and the odd tables."""

import pytest

from compare import assert_same
from pitlane import jobs
from pitlane.plans import graphs_sql, marts_sql, quality_sql, racing_sql

PAIRS = sorted(
    (name[:-4].lower(), sql)
    for mod in (racing_sql, marts_sql, quality_sql, graphs_sql)
    for name, sql in vars(mod).items()
    if name.endswith("_SQL") and isinstance(sql, str) and hasattr(jobs, name[:-4].lower())
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_dir, folder, name, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(getattr(jobs, name)(spark, tables), tables, sql)
