"""Entity resolution for resent files and renumbered vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions import paths, values
from zonetally.functions.columns import coalesce_zero
from zonetally.lake import Lake, filter_data_files
from zonetally.operators import manifests
from zonetally.operators.graphs import connected_components, find_roots
from zonetally.operators.scan import scan_files
from zonetally.operators.skew import join_lookup
from zonetally.workspace import checkpoint
from zonetally.zones import RAW, Zones, in_zone

# Sentinel values that senders use for an unknown vehicle id or code.
PLACEHOLDERS = {"vehicle_id": ("0", "-1"), "vehicle_code": ("UNKNOWN",)}


def resolve_resend_chains(zones: Zones) -> DataFrame:
    """Return each RAW file in a resend chain with its original path and whether it is current.

    A manifest's ``Replaces`` entry is ignored unless it references a file that landed earlier,
    which prevents cycles.
    """
    files_df = (
        filter_data_files(zones.objects)
        .filter(in_zone(RAW))
        .select("path", "landed_at")
    )
    replacements_df = manifests.entries(
        manifests.scan_manifests(zones), manifests.REPLACES
    ).select(paths.data_path().alias("path"), F.col("value").alias("parent"))
    edges_df = checkpoint(
        join_lookup(
            replacements_df.join(files_df, "path"),
            files_df.toDF("parent", "parent_landed_at"),
            ["parent"],
        )
        .filter(F.col("parent_landed_at") < F.col("landed_at"))
        .select(F.col("path").alias("node"), "parent")
    )
    replaced_df = edges_df.select(
        F.col("parent").alias("node"), F.lit(True).alias("replaced")
    )
    return (
        find_roots(edges_df)
        .join(replaced_df.distinct(), "node", "full")
        .select(
            F.col("node").alias("path"),
            F.coalesce("root", "node").alias("original_path"),
            coalesce_zero("depth").alias("depth"),
            F.col("replaced").isNull().alias("is_current"),
        )
    )


def group_vehicle_identities(lake: Lake) -> DataFrame:
    """Group vehicle ids that are transitively connected by shared codes in RAW records."""
    id_code_pairs_df = checkpoint(_build_identity_edges(lake))
    # Each code is represented by its smallest id, so only codes with multiple ids produce edges.
    codes_df = id_code_pairs_df.groupBy("vehicle_code").agg(
        F.min("vehicle_id").alias("node"), F.count("*").alias("ids")
    )
    edges_df = join_lookup(
        id_code_pairs_df, codes_df.filter(F.col("ids") > 1), ["vehicle_code"]
    ).select(F.col("vehicle_id").alias("a"), F.col("node").alias("b"))
    nodes_df = (
        id_code_pairs_df.select(
            F.col("vehicle_id").alias("node"), F.lit(0).alias("codes")
        )
        .union(codes_df.select("node", F.lit(1)))
        .groupBy("node")
        .agg(F.sum("codes").alias("codes"))
    )
    members_df = checkpoint(connected_components(nodes_df, edges_df))
    groups_df = members_df.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_ids"),
        F.sum("codes").alias("group_codes"),
    )
    return join_lookup(members_df, groups_df, ["component"]).select(
        F.col("node").alias("vehicle_id"), "group_id", "group_ids", "group_codes"
    )


def _build_identity_edges(lake: Lake) -> DataFrame:
    positions = {name: lake.catalog.position_of(name) for name in PLACEHOLDERS}
    records_df = (
        scan_files(lake.zones, lake.copies(RAW))
        .with_file_columns(**positions)
        .records()
    )
    id_code_pairs_df = records_df.select(
        *[values.parse_cell(f"get(cells, {name})").alias(name) for name in PLACEHOLDERS]
    )
    for name, placeholders in PLACEHOLDERS.items():
        id_code_pairs_df = id_code_pairs_df.filter(~F.col(name).isin(*placeholders))
    return id_code_pairs_df.distinct()
