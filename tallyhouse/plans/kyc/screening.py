"""Fuzzy-match the names of customers awaiting review against those of rejected customers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, translate, trim

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.spelling import find_nearest_names
from tallyhouse.plans.kyc.job import OPEN_STATUSES
from tallyhouse.sources.scratch import materialize

REJECTED = "REJECTED"
MAX_EDITS = 3


def screen_names(customers: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Return each applicant's ``merchant_id`` with the closest name's ``matched_merchant_id`` and ``edit_distance``.

    Names are trimmed and lowercased (ASCII only) before comparison. Ties are broken by ascending id. Both match
    columns are null if no name is within ``max_edits``. Rows without an id or a name are ignored.
    """
    normalized_name = translate(trim("merchant_name"), ascii_uppercase, ascii_lowercase)
    normalized = customers.withColumn("name", normalized_name).filter(
        isnotnull("merchant_id") & (col("name") != "")
    )
    applicants = normalized.filter(col("kyc_status").isin(*OPEN_STATUSES)).select(
        "merchant_id", "name"
    )
    rejected = normalized.filter(col("kyc_status") == REJECTED)
    watchlist = materialize(
        rejected.groupBy("name").agg(F.min("merchant_id").alias("id"))
    )

    exact_matches = watchlist.select("name", _match_struct(lit(0)))
    unmatched = (
        applicants.select("name").distinct().join(watchlist, "name", "left_anti")
    )
    fuzzy_matches = find_nearest_names(unmatched, watchlist, max_edits).select(
        "name", _match_struct(col("distance"))
    )
    by_merchant = lookup_join(
        applicants, materialize(exact_matches.union(fuzzy_matches)), "name", "left"
    ).groupBy("merchant_id")
    best_match = F.min("match")
    return by_merchant.agg(
        best_match["id"].alias("matched_merchant_id"),
        best_match["distance"].alias("edit_distance"),
    )


def _match_struct(distance: Column) -> Column:
    return struct(distance.alias("distance"), "id").alias("match")
