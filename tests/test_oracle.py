"""Every query with reference SQL equals that SQL run in DuckDB over the same tables."""

import pytest

from dealscope.plans import  rollups
from tests.oracle import duckdb_connection


def _id(case):
    return f"{case[0].__module__.rsplit('.', 1)[-1]}.{case[0].__name__}"


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_campaign_lift_matches_sql(spark, request, folder):
    """Sums of fractions depend on their order in the last digits, so they are compared closely, not exactly."""
    folder = request.getfixturevalue(folder)
    found = {r[0]: tuple(r[1:]) for r in rollups.campaign_lift(spark, folder).collect()}
    expected = {r[0]: tuple(r[1:]) for r in duckdb_connection(folder).execute(rollups.CAMPAIGN_LIFT_SQL).fetchall()}
    assert found.keys() == expected.keys()
    for campaign, values in expected.items():
        for got, value in zip(found[campaign], values, strict=True):
            assert got == (value if value is None else pytest.approx(value, rel=1e-12)), campaign
