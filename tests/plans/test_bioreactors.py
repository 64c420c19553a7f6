from tallyhouse.operators.conversion import convert_columns
from tallyhouse.plans.bioreactors import job, reports
from tests.support import assert_same_rows, raw_table, collect_rows, write_csv


def test_job(spark, tmp_path):
    start = "2025-01-01 10:00:00.900"
    end = "2025-01-01T11:30:00Z"
    runs = [
        ("best", "R1", "Batch", start, end, 10, 12, "COMPLETED"),
        ("tied", "R2", "Batch", end, start, 5, 6, "COMPLETED"),
        ("negative", "R1", "Batch", start, "n/a", -1, 2, "COMPLETED"),
        ("no input", "R1", "Batch", start, end, 0, 2, "COMPLETED"),
        ("aborted", "R1", "Batch", start, end, 1, 9, "ABORTED"),
        ("no type", "R1", "", start, end, 4, 1, "COMPLETED"),
        ("elsewhere", "R9", "Batch", start, end, 1, 9, "COMPLETED"),
    ]
    reactors = [("R1", "Vat", ""), ("R2", "", "East")]
    outputs = job.run(
        spark,
        write_csv(tmp_path / "runs.csv", " ".join(job.define_run_schema().names), runs),
        write_csv(
            tmp_path / "reactors.csv", "reactor_id reactor_name facility", reactors
        ),
    )
    assert collect_rows(outputs.runs, "duration_minutes", "yield_pct", "reactor_label")[
        :4
    ] == [
        (90, 120, "Vat - Unknown"),
        (0, 120, "East"),
        (None, -200, "Vat - Unknown"),
        (90, None, "Vat - Unknown"),
    ]
    ranks = outputs.yield_ranking.select("run_id", "yield_rank")
    assert_same_rows(ranks, [("best", 1), ("tied", 1), ("negative", 2), ("no type", 1)])


def test_scorecard_includes_idle_reactors_with_null_rank(spark):
    rows = [("a", 0.5), ("b", 0.5 + 1e-10), ("c", 0.25)]
    runs = raw_table(
        spark,
        "bioreactor_runs",
        "reactor_id output_mass",
        rows,
        input_mass=1.0,
        run_status="COMPLETED",
    )
    facilities = [("a", None), ("b", "Unknown"), ("c", None), ("d", None)]
    reactors = raw_table(spark, "reactors", "reactor_id facility", facilities)
    scorecard = reports.build_reactor_scorecard(job.compute_run_metrics(runs), reactors)
    expected = [("a", 1, 1), ("b", 1, 1), ("c", 1, 2), ("d", 0, None)]
    assert_same_rows(
        scorecard.select("reactor_id", "run_count", "facility_rank"), expected
    )


def test_turnaround_uses_max_end_time_of_strictly_earlier_runs(spark, at_scale):
    run_hours = {
        "long": (1, 6),
        "twin": (1, 2),
        "inside": (3, 4),
        "flush": (6, 7),
        "later": (9, 9),
        "backwards": (8, 7),
    }
    rows = [
        (run_id, f"2025-01-01 0{start}:00:00", f"2025-01-01 0{end}:00:00")
        for run_id, (start, end) in run_hours.items()
    ]
    runs = convert_columns(
        raw_table(
            spark, "bioreactor_runs", "run_id start_ts end_ts", rows, reactor_id="R"
        ),
        job.RUN_TYPES,
    )
    assert_same_rows(
        reports.compute_run_turnaround(runs).select(
            "run_id", "idle_minutes", "is_overlap"
        ),
        [
            ("long", None, False),
            ("twin", None, False),
            ("inside", 0.0, True),
            ("flush", 0.0, False),
            ("later", 120.0, False),
        ],
    )


def test_yield_percent_ranks_cover_completed_runs_with_non_null_yield(spark):
    rows = [(1.0, float(mass), "COMPLETED") for mass in range(10)] + [
        (0.0, 1.0, "COMPLETED"),
        (1.0, 1.0, "RUNNING"),
    ]
    runs = job.compute_run_metrics(
        raw_table(spark, "bioreactor_runs", "input_mass output_mass run_status", rows)
    )
    percent_ranks = sorted(
        collect_rows(
            reports.estimate_yield_percent_ranks(runs), "yield_pct", "yield_standing"
        )
    )
    assert [round(percent_rank, 1) for _, percent_rank in percent_ranks] == [
        i / 10 for i in range(10)
    ]
