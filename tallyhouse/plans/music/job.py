"""Enrich the track catalogue and report its artists and most streamed genres."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month, year

from tallyhouse.functions.times import midnight, month_start
from tallyhouse.operators.conversion import convert_column
from tallyhouse.operators.ranking import sorted_distinct_values, top_groups
from tallyhouse.sources.csv import ID, CsvSource, read_csv

TRACK_TYPES = {
    "track_title": "string",
    "artist_name": "string",
    "genre": "string",
    "release_date": "date",
    "status": "string",
    "stream_count": "bigint",
}

# Fallback for null genres, and the status of tracks available to listeners.
DEFAULT_GENRE = "Uncategorized"
PUBLISHED = "Published"


def load_music_tracks(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read the track CSV, with ``release_date`` as a date."""
    return read_csv(spark, source, TRACK_TYPES | {"track_id": ID})


def fill_missing_genre(tracks: DataFrame) -> DataFrame:
    """Fill null genres with ``DEFAULT_GENRE``. Empty strings are left unchanged."""
    return tracks.withColumn("genre", coalesce("genre", lit(DEFAULT_GENRE)))


def add_release_calendar(tracks: DataFrame) -> DataFrame:
    """Add ``release_year``, ``release_month`` and the timestamp ``release_month_start``."""
    release_date = convert_column(tracks, "release_date", "date")
    return tracks.withColumns(
        {
            "release_year": year(release_date),
            "release_month": month(release_date),
            "release_month_start": midnight(month_start(release_date)),
        }
    )


def published(tracks: DataFrame) -> DataFrame:
    """Keep the published tracks."""
    return tracks.filter(col("status") == PUBLISHED)


def unique_published_artists(
    tracks: DataFrame, position: str | None = None
) -> DataFrame:
    """Return sorted, distinct artists with a published track. ``position`` names an optional 1-based index column."""
    return sorted_distinct_values(published(tracks), "artist_name", position)


def top_n_genres_by_streams(tracks: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` genres by ``total_streams`` of published tracks."""
    return top_groups(
        published(tracks), n, "genre", total_streams=F.sum("stream_count")
    )


class MusicOutputs(NamedTuple):
    """The tracks with derived release date columns, the published artists, and the top genres."""

    tracks: DataFrame
    published_artists: DataFrame
    top_genres: DataFrame


def analyse(tracks: DataFrame, genre_count: int = 5) -> MusicOutputs:
    """Compute all outputs from a DataFrame of tracks."""
    catalogue = add_release_calendar(fill_missing_genre(tracks))
    return MusicOutputs(
        catalogue,
        unique_published_artists(catalogue),
        top_n_genres_by_streams(catalogue, genre_count),
    )


def run(spark: SparkSession, source: CsvSource, genre_count: int = 5) -> MusicOutputs:
    """Enrich the catalogue in a track CSV and report its most streamed genres."""
    return analyse(load_music_tracks(spark, source), genre_count)
