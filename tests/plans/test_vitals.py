import random
from datetime import datetime, timedelta

import pytest

from tallyhouse.plans.vitals import intake, job, queries, reports
from tallyhouse.plans.vitals.early_warning import predict_deterioration
from tests.support import (
    assert_same_rows,
    exact_auc,
    raw_table,
    collect_rows,
    collect_values,
    write_csv,
)

# All patients and readings in this file, including the malformed records, are synthetic test data.
COLUMNS = "observation_id patient_id reading_ts systolic heart_rate device_status"
READINGS = [
    ("O1", "P1", "2025-01-01T12:00:00+05:30", "185", "90", "OK"),
    ("O2", "P1", "2025-01-01 08:00:00", "120", "70", "OK"),
    ("O3", "P1", "2025-01-01 08:00:00", " 150 ", "ERR", "OK"),
    (None, "P2", "n/a", "98.0", "110", None),
    ("O5", None, None, "200", None, "OK"),
]


def make_classified_readings(spark, rows):
    return job.classify_raw_readings(
        raw_table(spark, "vital_observations", "patient_id reading_ts systolic", rows)
    )


def test_alert_level_uses_most_severe_measurement_and_ignores_nulls(spark):
    expected_levels = {
        ("180", None): "Critical",
        (None, "130"): "Critical",
        ("179", "129"): "Warning",
        ("140", "60"): "Warning",
        ("200.0", "100"): "Warning",
        ("139", "99"): "Normal",
        (None, None): "Normal",
    }
    readings = job.classify_raw_readings(
        raw_table(spark, "vital_observations", "systolic heart_rate", expected_levels)
    )
    assert collect_values(readings, "alert_level") == list(expected_levels.values())


def test_job_end_to_end(spark, tmp_path):
    patients = [
        ("P1", "Red"),
        ("P1", "Red"),
        ("P2", "Red"),
        ("P2", ""),
        ("", "Blue"),
        ("P3", "Blue"),
    ]
    outputs = job.run(
        spark,
        write_csv(tmp_path / "readings.csv", COLUMNS, READINGS),
        write_csv(tmp_path / "patients.csv", "patient_id care_team", patients),
    )
    assert collect_values(outputs.readings, "alert_level") == [
        "Critical",
        "Normal",
        "Warning",
        "Warning",
        "Critical",
    ]
    latest = outputs.latest_readings.select("patient_id", "observation_id")
    assert_same_rows(latest, [("P1", "O3"), ("P2", None), (None, "O5")])
    assert_same_rows(outputs.team_alerts, [("Red", 4, 290 / 3), (None, 0, 110.0)])


def test_load_accepts_or_quarantines_every_row_and_is_idempotent(spark, tmp_path):
    input_path = write_csv(tmp_path / "readings.csv", COLUMNS, READINGS)
    output_dir = str(tmp_path / "loaded")
    for _ in range(2):
        intake.load_with_quarantine(spark, input_path, output_dir)
        accepted = intake.read_accepted(spark, output_dir).select(
            "observation_id", "systolic"
        )
        assert_same_rows(accepted, [("O1", 185), ("O2", 120), ("O5", 200)])
        quarantined = [
            (*READINGS[2], "heart_rate"),
            (*READINGS[3], "reading_ts,systolic"),
        ]
        assert_same_rows(intake.read_quarantine(spark, output_dir), quarantined)


def test_malformed_records_are_quarantined_without_affecting_valid_rows(
    spark, tmp_path
):
    lines = [f"O{i},P,2025-01-01,190,70,OK" for i in range(1_000)]
    # Intentionally malformed test records.
    malformed = {
        'O10,"P,2025-01-01,190,70,OK': "open_quote",
        "O11,P": "too_few_fields",
        f"{lines[12]},x": "too_many_fields",
    }
    lines[10:13] = malformed
    (tmp_path / "readings.csv").write_text(
        "\n".join([COLUMNS.replace(" ", ","), *lines])
    )
    output_dir = str(tmp_path / "loaded")
    intake.load_with_quarantine(spark, str(tmp_path / "readings.csv"), output_dir)
    assert (
        intake.read_accepted(spark, output_dir).count(),
        intake.read_quarantine(spark, output_dir).count(),
    ) == (997, 3)
    assert_same_rows(intake.read_damaged_records(spark, output_dir), malformed.items())


def test_episode_ends_only_when_all_readings_at_a_timestamp_are_normal(spark, at_scale):
    samples = [
        (1, 150),
        (2, 120),
        (2, 190),
        (9, 150),
        (10, 120),
        (11, 120),
        (12, 150),
        (12, 150),
    ]
    rows = [("P", f"2025-01-{day:02}", str(systolic)) for day, systolic in samples] + [
        ("P", None, "190")
    ]
    assert_same_rows(
        reports.alert_episodes(make_classified_readings(spark, rows)),
        [
            ("P", datetime(2025, 1, 1), datetime(2025, 1, 9), 3, "Critical"),
            ("P", datetime(2025, 1, 12), datetime(2025, 1, 12), 1, "Warning"),
        ],
    )


def test_deterioration_model_meets_holdout_auc_threshold(spark, small_dir):
    outputs = predict_deterioration(
        queries.vitals_classified_readings(spark, small_dir)
    )
    auc = exact_auc(
        collect_rows(outputs.scores.filter("is_holdout"), "turned_critical", "risk")
    )
    assert auc >= 0.8
    assert collect_values(outputs.quality, "roc_auc") == [pytest.approx(auc, abs=0.005)]


def test_deterioration_model_labels_correctly_and_does_not_leak_future_data(spark):
    rng = random.Random(8)
    cutoff = datetime(2025, 11, 1)
    horizon = timedelta(hours=2)
    readings = [
        (
            rng.choice(["a", "b", None]),
            cutoff + rng.randrange(-150, 50) * timedelta(minutes=20),
            systolic,
        )
        for systolic in rng.choices([None, 0, 110, 150, 170, 190], k=500)
    ]

    def score_readings(rows):
        raw_rows = [(patient, str(ts), str(systolic)) for patient, ts, systolic in rows]
        return collect_rows(
            predict_deterioration(make_classified_readings(spark, raw_rows)).scores
        )

    critical = {(patient, ts) for patient, ts, systolic in readings if systolic == 190}
    non_critical = {(patient, ts) for patient, ts, _ in readings if patient} - critical
    labels = [
        (p, t, any(p == q and t < u <= t + horizon for q, u in critical), t >= cutoff)
        for p, t in non_critical
    ]
    all_scores = score_readings(readings)
    assert_same_rows([row[:4] for row in all_scores], labels)
    assert all(0 < row[4] < 1 for row in all_scores)

    risks = {row[:2]: row[4] for row in all_scores if row[1] <= cutoff}
    assert {
        row[:2]: row[4]
        for row in score_readings([r for r in readings if r[1] <= cutoff])
    } == pytest.approx(risks)
