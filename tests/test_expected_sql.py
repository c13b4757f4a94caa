"""Every folder job that has expected SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import pytest

from pointmend.plans import expected_sql, runs
from tests.compare import assert_same, duck

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(expected_sql) if n.endswith("_SQL"))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, folders, name, scale):
    folder = folders[scale]
    df = getattr(runs, name)(spark, folder)
    assert_same(df, duck(folder), getattr(expected_sql, name.upper() + "_SQL"))
