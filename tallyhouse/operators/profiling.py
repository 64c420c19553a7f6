"""Single-pass profiling of raw tables: column types and values, duplicates and join key quality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    posexplode,
    struct,
    trim,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import as_column
from tallyhouse.functions.measures import first_match, zero_if_null
from tallyhouse.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER,
    matches_pattern,
    parse_date,
    parse_timestamp,
)
from tallyhouse.operators.conversion import convert_column

# Bit flags for the types that can be inferred from strings, narrowest first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}


def infer_column_types(raw_df: DataFrame, may_be_ids: bool = False) -> DataFrame:
    """Infer the narrowest type that fits all non-null values of each string column.

    Returns ``column_name``, ``column_number`` (1-based), ``inferred_type`` and ``empty_count``. Columns with
    no compatible type or no values fall back to ``string``. With ``may_be_ids``, ``int`` is never inferred, and
    ``double`` is ruled out for integers that would lose precision.
    """
    columns = raw_df.columns
    cells = raw_df.select(
        posexplode(array(*map(as_column, columns))).alias("position", "text")
    )
    type_mask = _compatible_type_mask(col("text"), may_be_ids)
    cell_types = cells.select(
        "position", type_mask.alias("fits"), isnull("text").alias("is_empty")
    )
    # One placeholder row per column ensures an empty table still reports its columns, without affecting inference.
    placeholders = raw_df.sparkSession.range(len(columns), numPartitions=1).select(
        col("id").cast("int").alias("position")
    )
    common_mask = bit_and("fits")
    narrowest_type = first_match(
        {name: common_mask.bitwiseAND(bit) != 0 for name, bit in _TYPE_BITS.items()},
        "string",
    )
    return (
        cell_types.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            narrowest_type.alias("inferred_type"),
            count_if("is_empty").alias("empty_count"),
        )
        .select(
            lit(columns)[col("position")].alias("column_name"),
            (col("position") + 1).alias("column_number"),
            "inferred_type",
            "empty_count",
        )
    )


def _compatible_type_mask(text: Column, may_be_ids: bool) -> Column:
    """Return a bitmask of the types that can represent a string value, or null for null input.

    Regex matching dominates the cost, so cheap character checks select which pattern to try.
    """

    def mask_if(is_parseable: Column, *types: str) -> Column:
        return when(is_parseable, _bits(*types)).otherwise(_bits())

    integer = text.try_cast("bigint")
    exact_mask = _bits("bigint", "double")
    int_bit, lossy_double_bit = (
        (0, 0) if may_be_ids else (_bits("int"), _bits("double"))
    )
    integer_mask = (
        when(
            (octet_length(text) < 10) | integer.between(-(2**31), 2**31 - 1),
            exact_mask + int_bit,
        )
        .when(integer.between(-(2**53), 2**53), exact_mask)
        .when(integer.isNotNull(), _bits("bigint") + lossy_double_bit)
        .otherwise(lossy_double_bit)
    )
    return (
        when(text.isNull(), None)
        .when(
            text.contains(":"), mask_if(parse_timestamp(text).isNotNull(), "timestamp")
        )
        .when(~text.contains(".") & matches_pattern(text, INTEGER), integer_mask)
        .when(matches_pattern(text, DECIMAL_PATTERN), _bits("double"))
        .otherwise(
            mask_if(
                text.contains("-") & parse_date(text).isNotNull(), "date", "timestamp"
            )
        )
    )


def _bits(*types: str) -> int:
    return sum(_TYPE_BITS[name] for name in types)


def count_cast_outcomes(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Count the null, castable and uncastable values in each column, given its target type."""
    column_stats = []
    for name, dtype in column_types.items():
        non_null_count = count(as_column(name))
        castable_count = count(convert_column(df, name, dtype))
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                (count("*") - non_null_count).alias("null_count"),
                castable_count.alias("readable_count"),
                (non_null_count - castable_count).alias("unreadable_count"),
            )
        )
    return df.agg(array(*column_stats).alias("counts")).select(inline("counts"))


def count_code_variants(
    df: DataFrame, codes_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the exact matches and variants of each expected code in the given columns.

    A variant differs from the code only in case or in leading or trailing spaces.
    """
    code_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(code).alias("code"),
            count_if(column == code).alias("exact_rows"),
            count_if((column != code) & (lower(trim(column)) == code.lower())).alias(
                "misspelt_rows"
            ),
        )
        for name, column in zip(codes_by_column, map(as_column, codes_by_column))
        for code in codes_by_column[name]
    ]
    return df.agg(array(*code_stats).alias("counts")).select(inline("counts"))


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return a single row of uniqueness metrics for ``key``.

    Reports ``row_count``, ``null_key_rows``, ``surplus_copies`` (exact duplicates beyond the first) and
    ``conflicting_keys`` (keys shared by differing rows). Only the keys and 128-bit fingerprints are shuffled.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr
        for column in map(as_column, df.columns)
        for expr in (column, column.isNull())
    ]
    fingerprint = (xxhash64(lit(seed), *hash_inputs) for seed in range(2))
    key_counts = df.groupBy(key).agg(
        count("*").alias("rows"), count_distinct(*fingerprint).alias("versions")
    )
    row_count = col("rows")
    distinct_count = col("versions")
    return key_counts.agg(
        zero_if_null(F.sum(row_count)).alias("row_count"),
        _sum_if(isnull(key), row_count).alias("null_key_rows"),
        zero_if_null(F.sum(row_count - distinct_count)).alias("surplus_copies"),
        count_if(isnotnull(key) & (distinct_count > 1)).alias("conflicting_keys"),
    )


def profile_join_keys(fact_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return a single row of match and fan-out metrics for an inner join on ``key``, without running the join."""
    combined_df = fact_df.select(key, lit(True).alias("is_fact")).union(
        lookup_df.select(key, lit(False))
    )
    key_counts = combined_df.groupBy(key).agg(
        count_if("is_fact").alias("fact_rows"),
        count_if(~col("is_fact")).alias("lookup_rows"),
    )
    fact_rows = col("fact_rows")
    lookup_rows = col("lookup_rows")
    has_key = col(key).isNotNull()
    return key_counts.agg(
        _sum_if(~has_key, fact_rows).alias("null_key_rows"),
        _sum_if(has_key & (lookup_rows == 0), fact_rows).alias("orphan_rows"),
        _sum_if(has_key & (lookup_rows > 0), fact_rows).alias("matched_rows"),
        _sum_if(has_key, fact_rows * lookup_rows).alias("joined_rows"),
        count_if(has_key & (lookup_rows > 1)).alias("repeated_keys"),
        count_if(has_key & (fact_rows == 0)).alias("unused_keys"),
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return zero_if_null(F.sum(when(condition, value)))
