"""Check column pruning and predicate pushdown in the reports' Parquet scans."""

import re

import pytest

from tallyhouse import catalog
from tallyhouse.session import changed_settings
from tests.support import get_physical_plan

# Report name -> (text expected in PushedFilters, columns in that scan's ReadSchema, shuffle count).
EXPECTED_SCANS = {
    "ad_campaign_summary": (
        "DELIVERED",
        "impression_id campaign_id spend_amount clicked delivery_status",
        1,
    ),
    "ad_engagement_bands": (
        "campaign_id",
        "impression_id campaign_id watched_seconds ad_length_seconds",
        0,
    ),
    "merchants_without_success": ("SUCCESS", "merchant_id settlement_status", 1),
    "triage_wait_job": (
        "Critical",
        "department arrival_time doctor_start_time priority",
        1,
    ),
    "trip_fare_model": ("Completed", "partner distance_km fare_amount status", 1),
    "vaccine_release_ready_count": ("RELEASED", "potency_pct release_status", 1),
}


@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_predicate_pushdown_and_column_pruning(spark, tiny_dir, name):
    expected_filter, expected_columns, expected_shuffles = EXPECTED_SCANS[name]
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(catalog.reports()[name](spark, tiny_dir))
    read_schema = re.search(
        rf"PushedFilters: .*{expected_filter}.*ReadSchema: struct<(.*)>", plan
    )[1]
    assert re.findall(r"(\w+):", read_schema) == expected_columns.split()
    assert plan.count("- Exchange ") == expected_shuffles


@pytest.mark.parametrize(
    "name", ["triage_wait_job", "triage_peak_queue", "vaccine_expiry_outlook"]
)
def test_string_columns_used_in_filters_are_parsed_once(spark, tiny_dir, name):
    plan_nodes = [
        line
        for line in get_physical_plan(
            catalog.reports()[name](spark, tiny_dir)
        ).splitlines()
        if "FileScan" not in line
    ]
    parsed_columns = [
        column
        for node in plan_nodes
        for column in set(re.findall(r"RLIKE\((\w+)", node))
    ]
    assert len(parsed_columns) == len(set(parsed_columns)) == 2
