"""Every job that has cross-check SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from tagpulse.plans import devices, devices_sql, trends, trends_sql

import oracle

PAIRS = ([(trends, trends_sql, n) for n in dir(trends_sql) if n.endswith("_SQL")
          and hasattr(trends, n[:-4].lower())]
         + [(devices, devices_sql, n) for n in dir(devices_sql) if n.endswith("_SQL")
            and hasattr(devices, n[:-4].lower())])


@pytest.fixture(scope="module")
def con_by_sf(data_dir):
    return {}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("plans,sqls,const", PAIRS, ids=[p[2][:-4].lower() for p in PAIRS])
def test_matches_crosscheck_sql(spark, data_dir, con_by_sf, sf, plans, sqls, const):
    root = os.path.join(data_dir, sf)
    if not os.path.isdir(root):
        pytest.skip(f"no {sf} tables")
    con = con_by_sf.setdefault(root, oracle.duck(root))
    df = getattr(plans, const[:-4].lower())(spark, root)
    ok, msg = oracle.compare(df, con, getattr(sqls, const))
    assert ok, msg
    if sf == "sf0.01":
        assert df.limit(1).count() == 1, "empty result proves nothing"
