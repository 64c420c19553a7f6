from datetime import datetime

from tallyhouse.plans.music import charts, intake, job
from tests.support import (
    assert_same_rows,
    raw_table,
    collect_rows,
    collect_values,
    write_csv,
)


def test_job(spark, tmp_path):
    rows = [
        ("ana", "", "2020-03-15", "Published", 3_000_000_000),
        ("Zed", "Uncategorized", "unknown", "Published", 3_000_000_000),
        ("", "pop", "", "Published", 7),
        ("ana", "Pop", "", "Published", 7),
        ("ana", "Jazz", "", "Published", ""),
        ("Kim", "Rock", "", "published", 99),
    ]
    path = write_csv(
        tmp_path / "tracks.csv",
        "artist_name genre release_date status stream_count",
        rows,
    )
    outputs = job.run(spark, path, genre_count=9)
    calendar_rows = collect_rows(
        outputs.tracks, "genre", "release_year", "release_month", "release_month_start"
    )
    assert calendar_rows[:2] == [
        ("Uncategorized", 2020, 3, datetime(2020, 3, 1)),
        ("Uncategorized", None, None, None),
    ]
    assert collect_values(outputs.published_artists, "artist_name") == [
        None,
        "Zed",
        "ana",
    ]
    assert collect_rows(outputs.top_genres) == [
        ("Uncategorized", 6_000_000_000),
        ("Pop", 7),
        ("pop", 7),
        ("Jazz", None),
    ]
    assert collect_values(job.top_n_genres_by_streams(outputs.tracks, 2), "genre") == [
        "Uncategorized",
        "Pop",
    ]


def test_fill_missing_genre_preserves_empty_strings(spark):
    tracks = raw_table(spark, "music_tracks", "genre", [("",), (None,)])
    assert collect_values(job.fill_missing_genre(tracks), "genre") == [
        "",
        "Uncategorized",
    ]


def test_charts_sum_streams_per_artist_and_break_ties_by_name(spark):
    rows = [("c", 4), ("c", 4), ("b", 5), ("a", 5), (None, 99), ("d", None)]
    defaults = {"genre": "Pop", "release_date": "2020-01-01", "status": "Published"}
    tracks = job.add_release_calendar(
        raw_table(spark, "music_tracks", "artist_name stream_count", rows, **defaults)
    )
    assert_same_rows(
        charts.build_artist_charts(tracks, size=2),
        [("Pop", 2020, 1, "c", 8), ("Pop", 2020, 2, "a", 5)],
    )


def test_malformed_lines_are_quarantined_verbatim(spark, tmp_path):
    header = "track_id,track_title,artist_name,genre,release_date,status,stream_count"
    valid_line = '1," a,\\",,,soon,Draft,5'
    # Intentionally malformed test records.
    malformed_records = [
        (2, '2,,,,,,"5', "open_quote"),
        (3, "3,,,,,,5,x", "too_many_fields"),
        (4, "4,,,,,", "too_few_fields"),
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join([header, *(line for _, line, _ in malformed_records), valid_line])
    )
    intake.load_with_quarantine(spark, f"{tmp_path}/a.csv", f"{tmp_path}/out")
    assert collect_rows(intake.read_accepted(spark, f"{tmp_path}/out")) == [
        (1, " a,\\", None, None, "soon", "Draft", 5)
    ]
    assert_same_rows(
        intake.read_quarantine(spark, f"{tmp_path}/out"), malformed_records
    )
