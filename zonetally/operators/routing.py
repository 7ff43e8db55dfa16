"""Resolve the warehouse table for each data file, or report which lookup failed.

A router adds a ``route`` struct to a DataFrame of files with a ``path`` column. Exactly one of its
fields ``table`` and ``problem`` is null. ``key`` is the routing key derived from the filename, and
``detail`` is the dataset, name, key or table that was not found.
"""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.catalog import Catalog
from zonetally.functions import paths
from zonetally.functions.columns import computed_once, typed_literal
from zonetally.operators.skew import join_lookup

MISSING_TABLE = "missing_table"
# Lookups in a Spark map literal are linear scans, so larger mappings use a join instead.
INLINE_ENTRIES = 256

Router = Callable[[DataFrame, Catalog], DataFrame]


def has_prefix(catalog: Catalog) -> Column:
    """Check whether the filename starts with its dataset's prefix; false for an unknown dataset."""
    prefix = catalog.feeds()[paths.dataset()]["prefix"]
    return F.coalesce(paths.filename().startswith(prefix), F.lit(False))


def route_by_prefix(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Route by the filename without its prefix and suffix, or by the last token of a dated name."""
    return _with_route(files, *_resolve_by_prefix(files, catalog))


def route_by_exact_name(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Route by mapping the full filename to a key, then the key to a table."""
    return _with_route(files, *_resolve_by_exact_name(files, catalog))


def by_either(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Route by prefix, falling back to the exact name. If both fail, report the prefix problem."""
    joined_df, exact_route = _resolve_by_exact_name(
        route_by_prefix(files, catalog), catalog
    )
    use_fallback = F.isnull("route.table") & exact_route["table"].isNotNull()
    return _with_route(
        files, joined_df, F.when(use_fallback, exact_route).otherwise(F.col("route"))
    )


def _with_route(files: DataFrame, joined_df: DataFrame, route: Column) -> DataFrame:
    return computed_once(joined_df, "route", route).select(*files.columns, "route")


def _resolve_by_prefix(files: DataFrame, catalog: Catalog) -> tuple[DataFrame, Column]:
    dataset = paths.dataset()
    filename = paths.filename()
    feed = catalog.feeds()[dataset]
    prefix = feed["prefix"]
    stem = F.replace(F.replace(filename, prefix), F.lit(".csv"))
    token = F.when(feed["dated_names"], F.substring_index(stem, "_", -1)).otherwise(
        stem
    )
    keyed_df = files.withColumn("key", F.when(filename.startswith(prefix), token))
    routes = {
        f"{dataset_name}/{key}": table
        for dataset_name, tables in catalog.prefix_routes.items()
        for key, table in tables.items()
    }
    mapped_df = _join_mapping(
        keyed_df, routes, F.concat(dataset, F.lit("/"), "key"), "named"
    )
    key_error = F.when(feed.isNull(), F.array(F.lit("unknown_dataset"), dataset))
    return _validate_route(
        mapped_df,
        catalog,
        key_error.otherwise(F.array(F.lit("wrong_prefix"), filename)),
    )


def _resolve_by_exact_name(
    files: DataFrame, catalog: Catalog
) -> tuple[DataFrame, Column]:
    keyed_df = _join_mapping(files, catalog.name_keys, paths.filename(), "key")
    mapped_df = _join_mapping(keyed_df, catalog.key_tables, F.col("key"), "named")
    return _validate_route(
        mapped_df, catalog, F.array(F.lit("unknown_name"), paths.filename())
    )


def _validate_route(
    mapped_df: DataFrame, catalog: Catalog, key_error: Column
) -> tuple[DataFrame, Column]:
    resolved_df = _join_mapping(
        mapped_df, {name: name for name in catalog.tables}, F.col("named"), "found"
    )
    failure = F.when(F.isnull("key"), key_error).otherwise(
        F.expr(f"""CASE WHEN named IS NULL THEN array('unknown_key', key)
            WHEN found IS NULL THEN array('{MISSING_TABLE}', named) END""")
    )
    route = F.expr(
        "struct(key, found AS table, failure[0] AS problem, failure[1] AS detail)"
    )
    return resolved_df.withColumn("failure", failure), route


def _join_mapping(
    frame: DataFrame, mapping: Mapping[str, str], key: Column, output_col: str
) -> DataFrame:
    if len(mapping) <= INLINE_ENTRIES:
        return frame.withColumn(
            output_col, typed_literal(dict(mapping), "map<string, string>")[key]
        )
    arrow_table = pa.table(
        {"sought": list(mapping), output_col: list(mapping.values())}
    )
    lookup_df = frame.sparkSession.createDataFrame(arrow_table)
    return join_lookup(
        frame.withColumn("sought", key), lookup_df, ["sought"], "left"
    ).drop("sought")
