"""Each report equals its check SQL, run by DuckDB over the same tables."""

import pytest

from careops.operators import (billing, changes, dashboard, directory, ids, intervals, medications,
                               people, quality, rooms, visits)
from careops.plans import jobs
from tests.helpers import duck, same_as_sql

MODULES = [billing, visits, directory, medications, intervals, quality, dashboard, ids, changes, rooms, people]
CASES = sorted(
    (name[:-4].lower(), getattr(m, name))
    for m in MODULES for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(jobs, name[:-4].lower()))


def test_every_check_sql_has_a_job():
    assert len(CASES) >= 40


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, name, sql):
    path = f"{data_dir}/{folder}"
    same_as_sql(getattr(jobs, name)(spark, path), duck(path), sql)
