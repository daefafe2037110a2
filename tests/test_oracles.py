"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from paddock import jobs
from paddock.plans import approx, bronze, gold, profile
from paddock.sources.lookup import nationality_region
from tests.oracle import compare, duck_connection



@pytest.fixture(scope="module")
def duck_small(small):
    return duck_connection(small)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_landing_profile_matches_reference_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip("no table set with odd rows next to the scale-factor folders")
    err = compare(jobs.landing_profile(spark, folder).drop("top_value"), duck_connection(folder), profile.LANDING_PROFILE_COUNTS_SQL)
    assert err is None, err


def test_nationality_lookup_matches_reference_sql(spark, duck_small):
    assert compare(nationality_region(spark), duck_small, gold.NATIONALITY_REGION_LOOKUP_SQL) is None
