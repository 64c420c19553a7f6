"""Audit silent data quality issues in the jobs: failed casts, dropped rows, join fan-out and double counting."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.profiling import (
    count_cast_outcomes,
    profile_join_keys,
    count_duplicates,
    count_code_variants,
)
from tallyhouse.operators.results import union_with_label
from tallyhouse.plans.ads import job as ads
from tallyhouse.plans.bioreactors import job as bioreactors
from tallyhouse.plans.kyc import job as kyc
from tallyhouse.plans.music import job as music
from tallyhouse.plans.settlements import job as settlements
from tallyhouse.plans.triage import job as triage
from tallyhouse.plans.trips import job as trips
from tallyhouse.plans.vaccines import job as vaccines
from tallyhouse.plans.vitals import job as vitals
from tallyhouse.sources.tables import TABLES, read_table

# Target column types that the loaders apply to each raw table.
_LOADED_TYPES = {
    "settlements": settlements.SETTLEMENT_TYPES,
    "vital_observations": vitals.READING_TYPES,
    "bioreactor_runs": bioreactors.RUN_TYPES,
    "merchants": kyc.CUSTOMER_TYPES,
    "vaccine_batches": vaccines.REQUIRED_TYPES,
    "music_tracks": music.TRACK_TYPES,
}

# Lookup table and join key for each fact table.
_LOOKUPS = {
    "settlements": ("merchants", "merchant_id"),
    "vital_observations": ("patients", "patient_id"),
    "bioreactor_runs": ("reactors", "reactor_id"),
    "ad_impressions": ("ad_campaigns", "campaign_id"),
}

# Codes that the jobs filter on, by raw table and column.
_FILTER_CODES = {
    "ad_impressions": {"delivery_status": [ads.DELIVERED], "clicked": [ads.CLICKED]},
    "bioreactor_runs": {"run_status": [bioreactors.COMPLETED]},
    "delivery_trips": {"status": [trips.COMPLETED]},
    "merchants": {"kyc_status": kyc.OPEN_STATUSES},
    "music_tracks": {"status": [music.PUBLISHED]},
    "patients": {"priority": triage.URGENT_PRIORITIES, "status": [triage.ACTIVE]},
    "settlements": {"settlement_status": [settlements.SUCCESS, settlements.PENDING]},
    "vaccine_batches": {"release_status": [vaccines.RELEASED]},
}

# Intended primary key of each raw table whose export may contain duplicates.
_PRIMARY_KEYS = {
    "ad_impressions": "impression_id",
    "bioreactor_runs": "run_id",
    "delivery_trips": "trip_id",
    "merchants": "merchant_id",
    "patients": "case_id",
    "rides": "rideid",
    "settlements": "settlement_id",
    "vaccine_batches": "batch_id",
    "vital_observations": "observation_id",
}


def text_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, parseable and unparseable values in each string column that a loader casts."""
    audits = {}
    for table, types in _LOADED_TYPES.items():
        casts = {
            name: dtype for name, dtype in types.items() if dtype != TABLES[table][name]
        }
        audits[table] = count_cast_outcomes(read_table(spark, data_dir, table), casts)
    return union_with_label(audits, "table_name")


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each lookup join drops or fans out due to null, unmatched or duplicate keys."""
    audits = {
        table: profile_join_keys(
            read_table(spark, data_dir, table), read_table(spark, data_dir, lookup), key
        )
        for table, (lookup, key) in _LOOKUPS.items()
    }
    return union_with_label(audits, "fact_table")


def code_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that job filters miss only because a status or priority differs in case or padding."""
    audits = {
        table: count_code_variants(read_table(spark, data_dir, table), codes)
        for table, codes in _FILTER_CODES.items()
    }
    return union_with_label(audits, "table_name")


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's duplicate rows, which the jobs double-count, and primary keys with conflicting rows."""
    audits = {
        table: count_duplicates(read_table(spark, data_dir, table), key)
        for table, key in _PRIMARY_KEYS.items()
    }
    return union_with_label(audits, "table_name")
