"""Check that reports with reference SQL return the same columns, types and rows as that SQL in DuckDB."""

import pytest

from tallyhouse import catalog
from tests.support import assert_matches_sql, collect_rows, load_reference_sql

REPORTS_WITH_SQL = [
    report for report in catalog.reports().values() if load_reference_sql(report)
]
REPORTS_WITHOUT_SQL = [
    report for report in catalog.reports().values() if not load_reference_sql(report)
]


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small_dir, report):
    assert_matches_sql(spark, report, small_dir)


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_matches_sql_on_dirty_tables_at_scale(spark, rough_dir, at_scale, report):
    assert_matches_sql(spark, report, rough_dir)


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, report):
    assert_matches_sql(spark, report, empty_dir)


@pytest.mark.parametrize("report", REPORTS_WITHOUT_SQL)
def test_estimates_and_models_accept_empty_tables(spark, empty_dir, report):
    rows = collect_rows(report(spark, empty_dir))
    assert [row[0] for row in rows] == (
        [0] if report.__name__.endswith("_quality") else []
    )
