"""The staged views and the mart against their results stated in DuckDB SQL."""

from countymart.plans.mart import MART_COLUMNS, MART_SQL, two_party_demographics_mart
from countymart.plans.staging import (
    STAGED_DEMOGRAPHICS_SQL,
    STAGED_RETURNS_SQL,
    demographics_staging,
    returns_staging,
)
from tests.compare import assert_matches_sql


def test_returns_staging_matches_sql(spark, sf001):
    assert_matches_sql(returns_staging(spark, sf001), sf001, STAGED_RETURNS_SQL, ignore=("county_name",))


def test_demographics_staging_matches_sql(spark, sf001):
    assert_matches_sql(demographics_staging(spark, sf001), sf001, STAGED_DEMOGRAPHICS_SQL)


def test_mart_matches_sql(spark, sf001):
    df = two_party_demographics_mart(spark, sf001)
    assert df.columns == MART_COLUMNS
    assert_matches_sql(df, sf001, MART_SQL, ignore=("county_name",))


def test_mart_on_odd_rows(spark, odd_dir):
    assert_matches_sql(two_party_demographics_mart(spark, odd_dir), odd_dir, MART_SQL, ignore=("county_name",))
