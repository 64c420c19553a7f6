import pytest

from tallyhouse.plans.orders import job
from tests.support import collect_rows, collect_values, write_csv

NOON = "2025-08-01 12:00:00"
ORDERS = [
    ("1", "Vans", NOON, "2025-08-01 12:06:00", "Jam"),
    ("2", "Vans", NOON, "2025-08-01 12:12:00", "Jam"),
    ("3", "Bikes", NOON, "2025-08-01 12:18:00", None),
    ("4", "Bikes", NOON, "2025-08-01 11:30:00", "Jam"),
    ("5", "Air", NOON, "2025-08-01T19:00:00", "Fog"),
]


@pytest.fixture
def orders(spark):
    return job.compute_delay(job.load_inline_data(spark, ORDERS))


def test_negative_delays_are_clamped_and_unknown_delays_stay_null(orders):
    assert collect_values(orders, "delay_hours") == [0.1, 0.2, 0.3, 0, None]


def test_threshold_is_exclusive_and_delay_column_holds_hours_early(orders):
    assert collect_rows(job.get_delayed_orders(orders, 0.2), "order_id", "delay") == [
        ("3", 0)
    ]
    assert collect_values(job.get_delayed_orders(orders, -1), "delay") == [0, 0, 0, 0.5]


def test_exact_ties_are_broken_by_name_and_null_reason_can_rank_first(orders):
    assert collect_rows(job.most_delayed_partner(orders)) == [("Bikes", 0.3)]
    assert collect_rows(job.most_common_delay_reason(orders)) == [(None, 0.3)]


def test_job(spark, tmp_path):
    outputs = job.run(
        spark,
        write_csv(tmp_path / "orders.csv", " ".join(job.ORDER_COLUMNS), ORDERS),
        threshold=0.1,
    )
    assert collect_values(outputs.delayed_orders, "order_id") == ["2", "3"]
    assert collect_rows(outputs.culprits) == [("Bikes", 0.3, None, 0.3)]
