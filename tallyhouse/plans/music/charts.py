"""Artist charts per genre and release year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.conversion import with_pushdown_barrier
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.plans.music.job import published


def build_artist_charts(catalogue: DataFrame, size: int = 3) -> DataFrame:
    """Return the most streamed artists per genre and release year. Requires a ``release_year`` column."""
    group_cols = ["genre", "release_year"]
    totals = (
        with_pushdown_barrier(published(catalogue), "release_year")
        .filter(all_not_null("artist_name", "stream_count", "release_year"))
        .groupBy(*group_cols, "artist_name")
        .agg(F.sum("stream_count").alias("total_streams"))
    )
    charts = top_n_per_group(
        totals,
        size,
        "total_streams",
        ["artist_name"],
        within=group_cols,
        position="chart_position",
    )
    return charts.select(*group_cols, "chart_position", "artist_name", "total_streams")
