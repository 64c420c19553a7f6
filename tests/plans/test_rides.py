import pytest

from tallyhouse.plans.rides import job, network, queries
from tests.support import (
    assert_same_rows,
    exact_page_rank,
    raw_table,
    collect_rows,
    fetch_sql_rows,
    collect_values,
    write_csv,
)


def test_job_with_mixed_case_header(spark, tmp_path):
    rows = [
        ("R1", "C1", "D1", "A", "B", 5, 0.1),
        ("R2", "C1", "D1", "A", "B", 9, 0.2),
        ("", "C1", "D0", "A", "B", 5, 0.3),
        ("R4", "C2", "", "A", "B", "", 7),
        ("", "C2", "D3", "A", "B", 1, ""),
        ("R6", "", "D4", "A", "B", 5, -1),
        ("R7", "", "D4", "A", "B", 2, 1),
    ]
    path = write_csv(
        tmp_path / "rides.csv",
        "RideId CustomerID DriverID source destination distance earnings",
        rows,
    )
    outputs = job.run(spark, path, loyal_from=2)
    assert_same_rows(outputs.loyal_customers, [("C1", 2), (None, 2)])
    assert (
        collect_rows(outputs.rides, "is_loyal", "discount")
        == [(True, 0.10)] * 3 + [(None, 0.07)] * 4
    )
    assert collect_values(outputs.longest_rides, "rideid") == ["R2", None, "R1"]
    assert collect_rows(outputs.top_earners) == [(None, 7), ("D0", 0.3), ("D1", 0.3)]


def test_rider_estimates_match_exact_counts_within_tolerance(spark, rough_dir):
    exact_counts = fetch_sql_rows(
        rough_dir,
        "SELECT source, count(*), count(DISTINCT customerid) FROM rides GROUP BY 1",
    )
    actual = {
        place: counts
        for place, *counts in collect_rows(
            queries.approx_riders_per_place(spark, rough_dir)
        )
    }
    expected = {
        place: [rides, pytest.approx(riders, rel=0.05)]
        for place, rides, riders in exact_counts
        if place is not None
    }
    assert actual == expected


def test_shortest_routes_are_directed_and_accept_custom_origin(spark):
    rows = [
        ("A", "B", 5.0),
        ("A", "B", 2.0),
        ("B", "C", 1.0),
        ("A", "C", 9.0),
        ("D", "A", 1.0),
        ("C", "E", 0.0),
    ]
    rides = raw_table(spark, "rides", "source destination distance", rows)
    assert_same_rows(
        network.find_shortest_routes(rides, origin="B"),
        [("B", "B", 0.0), ("C", "B", 1.0)],
    )


def test_place_importance_matches_exact_page_rank(spark, rough_dir):
    edges = fetch_sql_rows(
        rough_dir,
        "SELECT source, destination, 1 FROM rides WHERE source <> destination AND distance > 0",
    )
    page_ranks = dict(collect_rows(queries.ride_place_importance(spark, rough_dir)))
    assert page_ranks == pytest.approx(exact_page_rank(edges), rel=0.01)


def test_connected_components_distinguish_customers_and_drivers_with_same_id(spark):
    edges = [(5, 1), (3, 1), (3, 2), (4, 2), (1, 5)]
    rows = [(ride_id, *edge) for edge in edges for ride_id in range(3)] + [
        (0, 1, 1),
        (1, 1, 1),
        (1, 1, 1),
        (None, 1, 1),
    ]
    components = network.find_regular_rider_components(
        raw_table(spark, "rides", "rideid customerid driverid", rows)
    )
    assert_same_rows(
        components, [(3, 3, 3, 2), (4, 3, 3, 2), (5, 3, 3, 2), (1, 1, 1, 1)]
    )


def test_ids_are_loaded_without_precision_loss(spark, tmp_path):
    rows = [(i, 10**19 + i, 1) for i in range(5)]
    rides = job.load_rides_csv(
        spark, write_csv(tmp_path / "a.csv", "rideid customerid driverid", rows)
    )
    assert [dtype for _, dtype in rides.dtypes] == ["bigint", "string", "bigint"]
    assert job.find_loyal_customers(rides).isEmpty()
