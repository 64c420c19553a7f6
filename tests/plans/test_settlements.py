import random
from datetime import datetime
from unittest import mock

import numpy as np
import pytest

from tallyhouse.operators.conversion import convert_columns
from tallyhouse.plans.settlements import job, ledger, queries, reports
from tallyhouse.plans.settlements.segments import segment_merchants
from tallyhouse.sources import stored
from tallyhouse.sources.scratch import IterationState
from tests.support import (
    assert_same_rows,
    failing_write,
    raw_table,
    collect_rows,
    collect_values,
    write_csv,
)

COLUMNS = (
    "settlement_id merchant_id settlement_ts gross_amount fee_amount settlement_status"
)


def test_job(spark, tmp_path):
    settlements = [
        ("S1", "M1", "2025-01-01T05:30:00+05:30", 0.3, 0.0, "SUCCESS"),
        ("S2", "M2", "n/a", 0.1, 0.0, "SUCCESS"),
        ("", "M2", "", 0.2, 0.0, "SUCCESS"),
        ("S4", "M3", "", 5.0, 1.0, "SUCCESS"),
        ("S5", "M4", "", "much", 1.0, "SUCCESS"),
        ("S6", "M5", "", 9.0, 1.0, "success"),
        ("S7", "", "", 9.0, 1.0, "SUCCESS"),
        ("S8", "M9", "", 9.0, 1.0, "SUCCESS"),
    ]
    merchants = [
        ("M1", "Inn", "", "high"),
        ("M2", "", "Bern", 2),
        ("M4", "Bar", "Oslo", 4),
        ("M5", "Deli", "", 5),
    ]
    merchants += [("M3", "Twice", "Oslo", 3)] * 2 + [("", "No id", "", 6)]
    outputs = job.run(
        spark,
        write_csv(tmp_path / "settlements.csv", COLUMNS, settlements),
        write_csv(
            tmp_path / "merchants.csv",
            "merchant_id merchant_name city risk_score",
            merchants,
        ),
    )

    first_settlement = outputs.enriched.filter("settlement_id = 'S1'").select(
        "settlement_ts", "city", "risk_score", "net_amount"
    )
    assert collect_rows(first_settlement) == [
        (datetime(2025, 1, 1), "Unknown", None, 0.3)
    ]
    assert outputs.enriched.count() == 7
    unpaid_merchants = outputs.merchants_without_success.select("merchant_name", "city")
    assert_same_rows(unpaid_merchants, [("Deli", None), ("No id", None)])
    expected_ranking = [
        ("M3", "Twice - Oslo", 8.0, 2, 1),
        ("M1", "Inn - Unknown", 0.3, 1, 2),
        ("M2", "Bern", 0.3, 1, 2),
        ("M4", "Bar - Oslo", None, 1, 4),
    ]
    assert_same_rows(outputs.ranking, expected_ranking)
    assert_same_rows(
        job.rank_merchants_by_net_amount(outputs.enriched), expected_ranking
    )


def test_load_raises_on_swapped_amount_columns(spark, tmp_path):
    assert job.define_settlement_schema().names == COLUMNS.split()
    swapped_header = COLUMNS.replace(
        "gross_amount fee_amount", "fee_amount gross_amount"
    )
    with pytest.raises(Exception, match="header does not conform"):
        job.load_settlements(
            spark,
            write_csv(tmp_path / "s.csv", swapped_header, [("S", "M", "", 1, 2, "")]),
        ).collect()


def test_previous_rank_uses_previous_calendar_month(spark):
    rows = [
        ("a", "2024-12-31", 1.0),
        ("b", "2024-12-01", 2.0),
        ("a", "2025-01-01", 1.0),
        ("b", "2025-02-01", 1.0),
    ]
    defaults = {"fee_amount": 0.0, "settlement_status": "SUCCESS"}
    raw_df = raw_table(
        spark, "settlements", "merchant_id settlement_ts gross_amount", rows, **defaults
    )
    ranking = reports.rank_merchants_by_month(
        convert_columns(raw_df, job.SETTLEMENT_TYPES)
    ).orderBy("settlement_month", "merchant_id")
    assert collect_rows(ranking, "settlement_rank", "previous_rank") == [
        (2, None),
        (1, None),
        (1, 2),
        (1, None),
    ]


HISTORY = [
    ("later wins", "M", "2025-01-01", 9.0, 0.0, "SUCCESS"),
    ("later wins", "M", "2025-01-02", 1.0, 0.0, "PENDING"),
    ("later wins", "M", "n/a", 9.0, 0.0, "SUCCESS"),
    ("decided wins", "M", "2025-01-01", 9.0, 0.0, "PENDING"),
    ("decided wins", "M", "2025-01-01T01:00:00+01:00", 1.0, 0.0, "FAILED"),
    ("greatest wins", None, None, 9.0, 0.0, "SUCCESS"),
    ("greatest wins", "M", None, 1.0, None, "SUCCESS"),
    ("greatest wins", "M", None, 1.0, 0.0, "SUCCESS"),
    (None, "M", "2025-01-01", 5.0, 0.0, "SUCCESS"),
]
CURRENT = [
    ("later wins", "M", datetime(2025, 1, 2), 1.0, 0.0, "PENDING"),
    ("decided wins", "M", datetime(2025, 1, 1), 1.0, 0.0, "FAILED"),
    ("greatest wins", "M", None, 1.0, 0.0, "SUCCESS"),
]
REJECTED = [(None, "M", datetime(2025, 1, 1), 5.0, 0.0, "SUCCESS")]


@pytest.mark.parametrize("seed", [1, 2])
def test_upsert_is_independent_of_batch_boundaries_and_order(spark, tmp_path, seed):
    rows = random.Random(seed).sample(HISTORY, len(HISTORY))
    for batch in (rows[:3], rows[3:6], rows[6:]):
        ledger.upsert_settlements(
            raw_table(spark, "settlements", COLUMNS, batch), str(tmp_path)
        )
    assert_same_rows(ledger.read_ledger(spark, str(tmp_path)), CURRENT)
    assert_same_rows(ledger.read_rejects(spark, str(tmp_path)), REJECTED)


def test_retrying_partially_written_batch_is_idempotent(spark, tmp_path):
    batch_path = write_csv(tmp_path / "delivery.csv", COLUMNS, HISTORY)
    ledger_dir = str(tmp_path / "books")
    with failing_write(after=1), pytest.raises(OSError):
        ledger.update_ledger(spark, batch_path, ledger_dir)
    for _ in range(2):
        ledger.update_ledger(spark, batch_path, ledger_dir)
    assert_same_rows(ledger.ledger_table(spark, ledger_dir).unmerged(), CURRENT)
    assert_same_rows(ledger.read_rejects(spark, ledger_dir), REJECTED)


def test_small_upsert_into_large_ledger_changes_only_batch_keys(spark, tmp_path):
    existing_rows = [
        (f"S{i}", "M", "2025-01-02", 1.0, 0.0, "PENDING") for i in range(5_000)
    ]
    update = ("S7", "2025-01-03")
    stale_update = ("S4000", "2025-01-01")
    insert = ("T", "2025-01-01")
    batch = [
        (key, "M", ts, 1.0, 0.0, "SUCCESS")
        for key, ts in (update, stale_update, insert)
    ] + [existing_rows[9]]
    with mock.patch.object(
        stored, "possible_matches", wraps=stored.possible_matches
    ) as prefilter_spy:
        for rows in (existing_rows, batch):
            ledger.upsert_settlements(
                raw_table(spark, "settlements", COLUMNS, rows), str(tmp_path)
            )
    assert prefilter_spy.call_count == 1
    successful_df = job.filter_successful(ledger.read_ledger(spark, str(tmp_path)))
    assert sorted(collect_values(successful_df, "settlement_id")) == ["S7", "T"]
    assert ledger.ledger_table(spark, str(tmp_path)).unmerged().count() == 5_002


def test_reconciliation_deducts_duplicates_reversals_and_null_id_rows(spark):
    rows = [("1", "copied", "2025-01-01", "SUCCESS")] * 3 + [
        (None, "no id", "2025-01-01", "SUCCESS")
    ]
    rows += [
        ("2", "reversed", "2025-01-01", "SUCCESS"),
        ("2", "reversed", "2025-01-02", "REVERSED"),
    ]
    rows += [
        ("3", "sound", "2025-01-01", "PENDING"),
        ("3", "sound", "2025-01-02", "SUCCESS"),
    ]
    columns = "settlement_id merchant_id settlement_ts settlement_status"
    raw_df = raw_table(
        spark, "settlements", columns, rows, gross_amount=5.0, fee_amount=1.0
    )
    assert_same_rows(
        reports.reconcile_payouts(convert_columns(raw_df, job.SETTLEMENT_TYPES)),
        [
            ("copied", 12.0, 4.0, 8.0),
            ("no id", 4.0, 0.0, 4.0),
            ("reversed", 4.0, 0.0, 4.0),
            ("sound", 4.0, 4.0, 0.0),
        ],
    )


def test_segments_have_low_within_cluster_variance(spark, small_dir):
    rows = collect_rows(
        queries.merchant_segments(spark, small_dir),
        "settlement_count",
        "avg_gross_amount",
        "segment",
    )
    points = np.log([row[:2] for row in rows])
    segments = np.array([row[2] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.9


def test_segmentation_with_fewer_merchants_than_clusters(spark):
    rows = [
        ("a", 5.0),
        ("b", 5.0),
        ("c", 900.0),
        ("c", 100.0),
        ("c", -1.0),
        (None, 1.0),
        ("d", None),
    ]
    raw_df = raw_table(
        spark,
        "settlements",
        "merchant_id gross_amount",
        rows,
        settlement_status="SUCCESS",
    )
    assert_same_rows(
        segment_merchants(raw_df),
        [("a", 1, 5.0, 0), ("b", 1, 5.0, 0), ("c", 2, 500.0, 1)],
    )


def test_reading_enriched_output_does_not_materialize_ranking(spark):
    settlements = raw_table(
        spark, "settlements", "merchant_id settlement_status", [("M", "SUCCESS")]
    )
    with mock.patch.object(
        IterationState, "advance", side_effect=AssertionError("a table was written")
    ):
        assert (
            job.analyse(
                settlements, raw_table(spark, "merchants", "merchant_id", [("M",)])
            ).enriched.count()
            == 1
        )
