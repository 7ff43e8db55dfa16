"""Analyze the API calls recorded in the audit log."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions import json_text, payloads
from zonetally.functions.columns import coalesce_zero
from zonetally.lake import SERIES_KEYS, Lake
from zonetally.operators.graphs import find_roots
from zonetally.operators.skew import (
    join_lookup,
    weighted_percentile,
    with_running_totals,
)
from zonetally.workspace import checkpoint
from zonetally.zones import ANALYTIC, RAW


def extract_payload_fields(audit_log: DataFrame) -> DataFrame:
    """Parse payloads into typed columns. Fields that are missing or have the wrong JSON type are null."""
    payload_state = (
        F.when(F.col("payload").isNull(), "absent")
        .when(F.col("json").isNull(), "invalid")
        .when(payloads.kind("payload") == "object", "object")
        .otherwise("other")
    )
    return payloads.with_json(audit_log).select(
        "id",
        payload_state.alias("payload_state"),
        payloads.text("market").alias("market"),
        payloads.text("table").alias("table_name"),
        payloads.text("client").alias("client"),
        payloads.get_integer_field("status").alias("status"),
        payloads.get_integer_field("latency_ms").alias("latency_ms"),
        payloads.text("error.code").alias("error_code"),
        payloads.get_array_length("request.vehicle_ids").alias("vehicle_count"),
    )


def infer_payload_schema(audit_log: DataFrame) -> DataFrame:
    """List every JSON path and type in each API's valid payloads, with first and last seen times.

    Payloads are grouped by shape first, so the Python UDF traverses only one payload per shape.
    """
    agg_exprs = [
        F.sum("payloads").alias("payloads"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    members_udf = F.arrow_udf(
        _extract_json_members, "array<struct<json_path:string, json_type:string>>"
    )
    timestamp = F.col("timestamp")
    return (
        payloads.with_json(audit_log)
        .filter(F.col("json").isNotNull())
        .withColumns(
            {"payloads": F.lit(1), "first_seen": timestamp, "last_seen": timestamp}
        )
        .groupBy("api_name", payloads.shape("payload").alias("shape"))
        .agg(*agg_exprs)
        .select("*", F.inline(members_udf("shape")))
        .groupBy("api_name", "json_path", "json_type")
        .agg(*agg_exprs)
    )


def compute_daily_api_stats(audit_log: DataFrame) -> DataFrame:
    """Compute call, failure and client counts and exact latency percentiles per API and day."""
    group_keys = ["day", "api_name"]
    calls = payloads.with_json(audit_log).select(
        F.col("timestamp").cast("date").alias("day"),
        "api_name",
        payloads.get_integer_field("latency_ms").alias("latency"),
        payloads.text("client").alias("client"),
        payloads.is_failure().alias("failed"),
    )
    # Grouping sets produce the latency histogram and the distinct clients in a single pass.
    is_latency_group = F.grouping("latency") == 0
    grouped_counts = calls.groupingSets(
        [[*group_keys, "latency"], [*group_keys, "client"]],
        *group_keys,
        "latency",
        "client"
    ).agg(
        F.when(is_latency_group, F.count("*")).alias("calls"),
        F.when(is_latency_group, F.count_if("failed")).alias("failures"),
        F.when(F.col("latency").isNotNull(), F.count("*")).otherwise(0).alias("timed"),
    )
    return (
        with_running_totals(
            grouped_counts, group_keys, ["latency", "client"], ["timed"]
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("failures").alias("failures"),
            F.count("client").alias("clients"),
            weighted_percentile("latency", "timed", 50).alias("p50_latency_ms"),
            weighted_percentile("latency", "timed", 95).alias("p95_latency_ms"),
        )
    )


def count_calls_per_delivery(audit_log: DataFrame, lake: Lake) -> DataFrame:
    """Count the calls made while each delivery was the latest in ANALYTIC, and the records it lost.

    This is an as-of join that avoids a range join: landings and calls are unioned into one
    timeline per table, and the running count of landings identifies each call's interval.
    """
    calls = payloads.with_json(audit_log).select(
        payloads.text("market").alias("market"),
        payloads.text("table").alias("table_name"),
        F.col("timestamp").alias("moment"),
        F.col("id").alias("call"),
        payloads.text("client").alias("client"),
    )
    landings = lake.deliveries(ANALYTIC).select(
        *SERIES_KEYS, F.col("landed_at").alias("moment"), "path"
    )
    timeline = checkpoint(
        calls.dropna(subset=[*SERIES_KEYS, "moment"])
        .unionByName(landings, allowMissingColumns=True)
        .withColumn("landings", F.col("path").isNotNull().cast("int"))
    )
    called_at = F.when(F.col("call").isNotNull(), F.col("moment"))
    # Nulls sort first, so a landing precedes any calls with the same timestamp.
    call_stats = (
        with_running_totals(
            timeline, SERIES_KEYS, ["moment", "call", "path"], ["landings"]
        )
        .groupBy(*SERIES_KEYS, "landings_so_far")
        .agg(
            F.max("path").alias("path"),
            F.count("call").alias("calls"),
            F.count_distinct("client").alias("clients"),
            F.min(called_at).alias("first_call"),
            F.max(called_at).alias("last_call"),
        )
        .filter(F.col("calls") > 0)
    )
    records_lost = F.col("raw_records") - F.col("analytic_records")
    return call_stats.join(lake.zone_counts(lake.copies(RAW, ANALYTIC)), "path").select(
        "path",
        "calls",
        "clients",
        "first_call",
        "last_call",
        records_lost.alias("records_lost"),
    )


def resolve_retry_chains(audit_log: DataFrame) -> DataFrame:
    """Resolve each call to the root of its retry chain and the chain's final status.

    ``retry_of`` is ignored unless it references an earlier id in the log, which prevents cycles.
    """
    retry_of = payloads.get_integer_field("retry_of")
    calls = checkpoint(
        payloads.with_json(audit_log).select(
            F.col("id").alias("node"),
            F.when(retry_of < F.col("id"), retry_of).alias("parent"),
            payloads.get_integer_field("status").alias("status"),
        )
    )
    retry_edges = calls.filter(F.col("parent").isNotNull())
    valid_parents = retry_edges.select("parent").intersect(calls.select("node"))
    calls_with_roots = checkpoint(
        calls.join(
            find_roots(join_lookup(retry_edges, valid_parents, ["parent"])),
            "node",
            "left",
        ).withColumns(
            {"root": F.coalesce("root", "node"), "depth": coalesce_zero("depth")}
        )
    )
    # A root precedes its retries, so the retries alone determine a chain's size and final status.
    chains = (
        calls_with_roots.filter(F.col("depth") > 0)
        .groupBy("root")
        .agg(
            F.count("*").alias("retries"),
            F.max_by("status", "node").alias("last_status"),
        )
    )
    final_status = F.when(F.col("retries").isNull(), F.col("status")).otherwise(
        F.col("last_status")
    )
    return join_lookup(calls_with_roots, chains, ["root"], "left").select(
        F.col("node").alias("id"),
        F.col("root").alias("root_id"),
        "depth",
        (coalesce_zero("retries") + 1).alias("chain_calls"),
        final_status.alias("final_status"),
    )


def _extract_json_members(shapes: pa.Array) -> pa.Array:
    member_type = pa.struct([("json_path", pa.string()), ("json_type", pa.string())])
    return pa.array(
        list(map(json_text.members, shapes.to_pylist())), pa.list_(member_type)
    )
