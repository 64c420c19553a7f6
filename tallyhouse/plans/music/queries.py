"""Catalogue reports over the raw ``music_tracks`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.conversion import convert_columns
from tallyhouse.plans.music import charts, job
from tallyhouse.sources.tables import read_table


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks = convert_columns(
        read_table(spark, data_dir, "music_tracks"), job.TRACK_TYPES
    )
    return job.add_release_calendar(job.fill_missing_genre(tracks))


def music_release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track with its genre and its release year, month and month start."""
    return _read_catalogue(spark, data_dir).select(
        "track_id",
        "genre",
        "release_date",
        "release_year",
        "release_month",
        "release_month_start",
    )


def music_published_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted, numbered list of artists with a published track."""
    return job.unique_published_artists(
        _read_catalogue(spark, data_dir), position="list_position"
    )


def music_top_artists_per_genre(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Return the most streamed artists per genre and release year."""
    return charts.build_artist_charts(_read_catalogue(spark, data_dir), size)
