"""Streaming jobs over object arrival events: ``path``, ``zone``, ``landed_at``."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from zonetally.functions import times
from zonetally.lake import Lake, filter_data_files, filter_dated_copies
from zonetally.operators.ledger import Ledger
from zonetally.operators.loading import load_newer_deliveries
from zonetally.sinks.versioned import KeyedTable, StoredWarehouse
from zonetally.zones import ANALYTIC, explode_hops, in_zone, pivot_by_zone

HOP_DEADLINE = timedelta(hours=6)

# A lake's file listing is fixed when it is opened, so each micro-batch reopens the lake.
LakeOpener = Callable[[], Lake]


def reconcile_arrivals(
    arrivals: DataFrame, open_lake: LakeOpener, ledger: Ledger
) -> DataStreamWriter:
    """Update a file's ledger row whenever one of its copies or its manifest lands."""
    return arrivals.writeStream.foreachBatch(
        lambda batch_df, _: ledger.update(open_lake(), batch_df)
    )


def load_snapshots(
    arrivals: DataFrame, open_lake: LakeOpener, warehouse: StoredWarehouse
) -> DataStreamWriter:
    """Overwrite a warehouse table whenever a newer ANALYTIC delivery lands for it."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        lake = open_lake()
        load_newer_deliveries(
            lake, filter_dated_copies(lake.routed(batch_df)), warehouse
        )

    return (
        filter_data_files(arrivals)
        .filter(in_zone(ANALYTIC))
        .writeStream.foreachBatch(load_batch)
    )


def open_hop_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = "path string, hop string, deadline timestamp_ntz, arrived_at timestamp_ntz, state string"
    return KeyedTable(spark, root, schema, ["path", "hop"])


def watch_deadlines(
    arrivals: DataFrame, hops: KeyedTable, allowed: timedelta = HOP_DEADLINE
) -> DataStreamWriter:
    """Upsert each hop's state: ``missing`` until it lands downstream, then ``late`` or ``on_time``.

    Hops that are not yet due are stored too, so they become alerts once their deadline passes,
    without requiring another arrival event.
    """
    deadline = F.col("upstream") + F.lit(allowed)
    arrived_at = F.col("downstream")
    state = (
        F.when(arrived_at.isNull(), "missing")
        .when(arrived_at > deadline, "late")
        .otherwise("on_time")
    )
    return (
        filter_data_files(arrivals)
        .groupBy("path")
        .agg(*pivot_by_zone("landed_at"))
        .select("path", explode_hops("landed_at"))
        .filter(F.col("upstream").isNotNull())
        .withColumns({"deadline": deadline, "arrived_at": arrived_at, "state": state})
        .writeStream.outputMode("update")
        .foreachBatch(lambda updates_df, _: hops.upsert(updates_df))
    )


def find_overdue_hops(hops: KeyedTable, now: datetime) -> DataFrame:
    """Return the late or missing hops whose deadline is before ``now``."""
    is_past_deadline = F.col("deadline") < times.timestamp_literal(now)
    return hops.read().filter(is_past_deadline & (F.col("state") != "on_time"))
