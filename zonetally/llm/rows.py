"""Helpers for building join keys without relying on unique IDs, and for bounded sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a compact, null-safe join ``key`` from the row's ID and a hash of its content."""
    hash_inputs = [
        expr for name in content_columns for expr in (F.col(name), F.isnull(name))
    ]
    key = F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*hash_inputs).alias("content")
    )
    return key.alias("key")


def wrap_rows_in_struct(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(F.struct("*").alias("row"), *extra_columns)


def bounded_sample(df: DataFrame, size: int, *hash_columns: str) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, chosen by hashing ``hash_columns``.

    Rows are prefiltered within each partition, so only about ``2 * size`` reach the global sort.
    """
    hash_fraction = F.pmod(F.xxhash64(*hash_columns), 1 << 53) / (1 << 53)
    return (
        df.filter(hash_fraction * df.count() <= 2 * size)
        .orderBy(hash_fraction)
        .limit(size)
    )
