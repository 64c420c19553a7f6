import random
from datetime import date
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from tallyhouse.operators.results import first_as_dict, first_or_default
from tallyhouse.plans.kyc import consolidation, job, screening
from tests.support import (
    assert_same_rows,
    levenshtein,
    raw_table,
    collect_rows,
    collect_values,
    write_csv,
)

# All email addresses in this file are synthetic.
EXPECTED_EMAIL_STATUSES = {
    None: "missing",
    "   ": "blank",
    " a@b.co ": "valid",
    "\tü@b.co": "valid",
    "a@@b.c": "valid",
    "@@..x": "valid",
    "a@b..": "valid",
    "a@b": "lenient_only",
    "a@b.": "lenient_only",
    "a@.c": "lenient_only",
    "@b.c": "lenient_only",
    "a@b.c\n": "lenient_only",
    "@" * 50_000: "lenient_only",
    "a.b.c": "invalid",
}


@pytest.fixture
def addressed(spark):
    return raw_table(
        spark, "merchants", "email", [(email,) for email in EXPECTED_EMAIL_STATUSES]
    )


def test_email_validation_statuses(addressed):
    assert collect_values(job.screen_emails(addressed), "verdict") == list(
        EXPECTED_EMAIL_STATUSES.values()
    )


@pytest.mark.parametrize(
    ("pattern", "passing"),
    [(job.STRICT_EMAIL, {"valid"}), (job.LENIENT_EMAIL, {"valid", "lenient_only"})],
)
def test_valid_emails_are_trimmed_of_spaces_only(addressed, pattern, passing):
    expected = [
        email.strip(" ")
        for email, status in EXPECTED_EMAIL_STATUSES.items()
        if status in passing
    ]
    assert (
        collect_values(job.remove_invalid_emails(addressed, pattern), "email")
        == expected
    )


def test_review_filter_uses_inclusive_bounds_and_exact_status_match(spark):
    rows = [
        (39, "PENDING"),
        (40, "PENDING"),
        (90, "REVIEW"),
        (91, "REVIEW"),
        (None, "REVIEW"),
        (50, "pending"),
    ]
    customers = raw_table(spark, "merchants", "risk_score kyc_status", rows)
    assert collect_values(
        job.filter_review_customers(customers, 40, 90), "risk_score"
    ) == [40, 90]
    assert collect_rows(job.filter_review_customers(customers, 90, 40)) == []


def test_statistics_skip_null_scores(spark):
    statistics = job.risk_score_statistics(
        raw_table(spark, "merchants", "risk_score", [(10,), (None,), (25,)])
    )
    assert first_as_dict(statistics) == {
        "min_score": 10,
        "max_score": 25,
        "avg_score": 17.5,
        "total_customers": 2,
    }


@pytest.mark.parametrize(
    ("rows", "strict", "lenient"),
    [
        ([("B", 60), ("A", 50), ("A", 70), (None, 99)], ("A", 60.0), (None, 99.0)),
        ([("A", None), (None, None)], ("", 0.0), ("A", None)),
        ([(None, None)], ("", 0.0), ("", 0.0)),
    ],
)
def test_city_with_highest_average_risk(spark, rows, strict, lenient):
    customers = raw_table(spark, "merchants", "city risk_score", rows)
    assert first_or_default(job.city_highest_average_risk(customers)) == strict
    assert (
        first_or_default(job.city_highest_average_risk(customers, lenient=True))
        == lenient
    )


def test_job(spark, tmp_path):
    rows = [
        ("K1", " a@x.example ", "PENDING", 50, "Oslo", "2024-05-06"),
        ("K2", "b@x.example", "REVIEW", 80, "", "2024-02-30"),
        ("K3", "c@x", "REVIEW", 60, "Bern", ""),
        ("K4", "d@x.example", "APPROVED", 10, "Oslo", ""),
    ]
    path = write_csv(
        tmp_path / "customers.csv",
        "customer_id email kyc_status risk_score city onboarding_date",
        rows,
    )
    strict_outputs = job.run(spark, path)
    lenient_outputs = job.run(spark, path, 55, 70, lenient=True)
    review_queue = strict_outputs.review_queue.select("customer_id", "onboarding_date")
    assert_same_rows(review_queue, [("K1", date(2024, 5, 6)), ("K2", None)])
    assert collect_rows(strict_outputs.risk_overview) == [
        (50, 80, 65.0, 2, "Oslo", 50.0)
    ]
    assert collect_values(lenient_outputs.review_queue, "customer_id") == ["K3"]
    assert collect_rows(lenient_outputs.risk_overview) == [
        (10, 80, 50.0, 4, None, 80.0)
    ]


def test_fractional_scores_are_preserved(spark, tmp_path):
    rows = [("a@b.c", "PENDING", "Oslo", score) for score in ("72.5", "60.0", "n/a")]
    overview = job.run(
        spark, write_csv(tmp_path / "a.csv", "email kyc_status city risk_score", rows)
    ).risk_overview
    assert collect_rows(overview, "min_score", "max_score", "total_customers") == [
        (60.0, 72.5, 2)
    ]


def test_consolidates_exports_with_different_schemas(spark, tmp_path):
    write_csv(
        tmp_path / "in/1.csv",
        "merchant_id risk_score onboarding_date",
        [("a", 7, "2025-02-30")],
    )
    write_csv(
        tmp_path / "in/2.csv",
        "onboarding_date risk_score city merchant_id",
        [("2025-01-02", 72.5, "Oslo", "b")],
    )
    for _ in range(2):
        consolidation.consolidate_exports(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    expected = [
        ("a", None, None, 7.0, None, None, None),
        ("b", None, "Oslo", 72.5, None, None, date(2025, 1, 2)),
    ]
    assert_same_rows(consolidation.read_customers(spark, f"{tmp_path}/out"), expected)


def test_name_screening_matches_brute_force(spark, at_scale):
    rng = random.Random(1)
    names = (
        "".join(rng.choices("abcdeé語😀", k=rng.randrange(1, 11))) for _ in range(400)
    )
    rows = [
        (f"M{i % 350}", name, "REJECTED" if i % 4 == 0 else "REVIEW")
        for i, name in enumerate(names)
    ]
    customers = raw_table(
        spark, "merchants", "merchant_id merchant_name kyc_status", rows
    )
    rejected = [(key, name) for key, name, status in rows if status == "REJECTED"]
    matches = {}
    for key, name, _ in (row for row in rows if row[2] == "REVIEW"):
        distances = (
            (levenshtein(name, rejected_name), rejected_key)
            for rejected_key, rejected_name in rejected
        )
        matches.setdefault(key, []).extend(
            match for match in distances if match[0] <= 3
        )
    expected = [
        (key, *min(candidates, default=(None, None))[::-1])
        for key, candidates in matches.items()
    ]
    assert_same_rows(screening.screen_names(customers), expected)


def test_shared_words_do_not_trigger_all_pairs_comparison(spark, monkeypatch):
    # Synthetic data: one applicant's name is a misspelling of a rejected name.
    rng = random.Random(2)
    names = [
        "".join(rng.choices(ascii_lowercase, k=12)) + " wholesale and trading company"
        for _ in range(600)
    ]
    names[300] = names[0][2:]
    rows = [
        (f"M{i}", name, "REJECTED" if i < 300 else "REVIEW")
        for i, name in enumerate(names)
    ]
    comparison_count = spark.sparkContext.accumulator(0)
    original_levenshtein = F.levenshtein
    counting_udf = udf(lambda left, right: comparison_count.add(1) or left, "string")
    monkeypatch.setattr(
        F,
        "levenshtein",
        lambda left, right, *args: original_levenshtein(
            counting_udf(left, right), right, *args
        ),
    )

    screened_df = screening.screen_names(
        raw_table(spark, "merchants", "merchant_id merchant_name kyc_status", rows)
    )
    assert_same_rows(
        screened_df,
        [("M300", "M0", 2), *((f"M{i}", None, None) for i in range(301, 600))],
    )
    assert 0 < comparison_count.value < 300 * 300 / 10
