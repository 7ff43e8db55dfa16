"""Reports on the error files, which contain rejected records and their validation messages.

A *hit* is a (cell, marker) pair where the cell contains the failure marker at least once.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetally.functions import failures, paths, values
from zonetally.functions.columns import computed_once, typed_literal
from zonetally.functions.failures import FAILURE_MARKERS
from zonetally.operators.scan import Scan, scan_files
from zonetally.operators.skew import top_n_per_group
from zonetally.zones import Zones

PROCESSED_TIME_FORMAT = "%H:%M-%S"


def scan_rejects(reject_zones: Zones) -> Scan:
    """Scan all CSV files in the error folders, including sidecars, and add their ``dataset``."""
    files_df = reject_zones.objects.filter(paths.is_csv()).select("zone", "path")
    return scan_files(reject_zones, computed_once(files_df, "dataset", paths.dataset()))


def read_reject_records(reject_zones: Zones) -> DataFrame:
    """Read the records of all error files, including any stray header rows."""
    return scan_rejects(reject_zones).records()


def build_error_report(
    scan: Scan, run_time: datetime, markers: Sequence[str] = FAILURE_MARKERS
) -> DataFrame:
    """Count the records and the hits per marker in each non-empty error file.

    Records that span blocks are counted from their fragments. They only need to be reassembled
    if a marker contains a quote or a line feed.
    """
    file_cols = ["path", "zone", "dataset"]
    marker_by_counter = {
        failures.get_counter_name(marker): marker for marker in markers
    }
    use_fragments = scan.straddled_blocks and not set("".join(markers)) & set('"\n')
    records_df = scan.uncut_records() if use_fragments else scan.records()
    hits_df = records_df.select(
        *file_cols, F.lit(1), *map(failures.cells_with, marker_by_counter.values())
    )
    if use_fragments:
        cells = scan.fragments().select(
            "*", F.posexplode("cells").alias("place", "cell")
        )
        position = F.col("first_position") + F.col("place")
        conditions = [
            position == 0,
            *[F.col("cell").contains(marker) for marker in marker_by_counter.values()],
        ]
        cells = cells.groupBy(*file_cols, "record_no", position.alias("position"))
        fragment_hits_df = cells.agg(
            *[F.max(condition.cast("int")) for condition in conditions]
        )
        hits_df = hits_df.union(fragment_hits_df.drop("record_no", "position"))
    sum_exprs = [F.sum(name).alias(name) for name in ("records", *marker_by_counter)]
    counts_df = (
        hits_df.toDF(*file_cols, "records", *marker_by_counter)
        .groupBy(file_cols)
        .agg(*sum_exprs)
    )
    return counts_df.select(
        "path",
        "zone",
        "dataset",
        paths.filename_date().alias("file_date"),
        F.lit(run_time.date()).alias("processed_date"),
        F.lit(run_time.strftime(PROCESSED_TIME_FORMAT)).alias("processed_time"),
        paths.filename().alias("filename"),
        "records",
        *marker_by_counter,
    )


def find_marker_cells(
    records_df: DataFrame, markers: Sequence[str] = FAILURE_MARKERS
) -> DataFrame:
    """Return one row per hit, with the full cell text as ``message``."""
    cells_df = records_df.select(
        "*", F.posexplode("cells").alias("position", "message")
    )
    return cells_df.select(
        "path",
        "zone",
        "record_no",
        (F.col("position") + 1).alias("cell_no"),
        F.explode(failures.find_markers_in_cell(F.col("message"), markers)).alias(
            "marker"
        ),
        "message",
    )


def count_hits_per_file(
    records_df: DataFrame, markers: Sequence[str] = FAILURE_MARKERS
) -> DataFrame:
    """Count ``hits`` and ``records`` with a hit per file and marker, including zero counts."""
    hits_by_marker = F.map_from_arrays(
        F.lit(list(markers)), F.array(*map(failures.cells_with, markers))
    )
    return (
        records_df.select(
            "path", "zone", "dataset", F.explode(hits_by_marker).alias("marker", "hits")
        )
        .groupBy("path", "zone", "dataset", "marker")
        .agg(
            F.sum("hits").alias("hits"), F.count_if(F.col("hits") > 0).alias("records")
        )
    )


def compute_error_trend(
    records_df: DataFrame, markers: Sequence[str] = FAILURE_MARKERS
) -> DataFrame:
    """Count daily hits per dataset, zone and marker, with the prior count and a rolling 7-day sum."""
    date_window = Window.partitionBy("dataset", "zone", "marker").orderBy(
        F.unix_date("file_date")
    )
    return (
        count_hits_per_file(records_df, markers)
        .filter(F.col("hits") > 0)
        .transform(computed_once, "file_date", paths.filename_date())
        .filter(F.col("file_date").isNotNull())
        .groupBy("dataset", "zone", "marker", "file_date")
        .agg(F.sum("hits").alias("hits"), F.count("*").alias("files"))
        .withColumns(
            {
                "previous_hits": F.lag("hits").over(date_window),
                "hits_7_days": F.sum("hits").over(date_window.rangeBetween(-6, 0)),
            }
        )
    )


def compute_marker_cooccurrence(
    records_df: DataFrame, markers: Sequence[str] = FAILURE_MARKERS
) -> DataFrame:
    """Compute how often two checks fail in the same record, and the lift over independent failure.

    Records are pre-aggregated by marker set, so pairs are generated from only a few rows.
    """
    with_markers_df = computed_once(
        records_df, "found", failures.find_markers_in_record(markers=markers)
    )
    marker_sets_df = (
        with_markers_df.filter(F.size("found") > 0).groupBy("dataset", "found").count()
    )
    marker_pairs = typed_literal(
        list(combinations(sorted(markers), 2)), "array<array<string>>"
    )
    marker_a = F.col("pair")[0]
    marker_b = F.col("pair")[1]
    has_a = F.array_contains("found", marker_a)
    has_b = F.array_contains("found", marker_b)
    count_both, count_a, count_b = [
        F.sum(F.when(condition, F.col("count")))
        for condition in (has_a & has_b, has_a, has_b)
    ]
    return (
        marker_sets_df.withColumn("pair", F.explode(marker_pairs))
        .groupBy("dataset", marker_a.alias("marker_a"), marker_b.alias("marker_b"))
        .agg(
            count_both.alias("records_both"),
            count_a.alias("records_a"),
            count_b.alias("records_b"),
            (
                count_both.cast("double")
                * F.sum("count")
                / (count_a.cast("double") * count_b)
            ).alias("lift"),
        )
        .filter(F.col("records_both") > 0)
    )


def find_uncounted_failures(
    records_df: DataFrame, markers: Sequence[str] = FAILURE_MARKERS
) -> DataFrame:
    """Find rejected records with no hit because their message is misspelled, unknown or missing."""

    def contains_phrase(phrase: str) -> Column:
        return F.exists(
            "folded", lambda cell: cell.contains(failures.folded(F.lit(phrase)))
        )

    failure_kind = (
        F.when(F.col("likely_marker").isNotNull(), "misspelled")
        .when(contains_phrase("failed"), "unknown")
        .otherwise("no_message")
    )
    return (
        records_df.filter(~failures.record_has_marker(markers=markers))
        .withColumn("folded", F.transform("cells", failures.folded))
        .withColumn(
            "likely_marker",
            F.coalesce(
                *[F.when(contains_phrase(marker), marker) for marker in markers]
            ),
        )
        .select(
            "path", "zone", "record_no", failure_kind.alias("kind"), "likely_marker"
        )
    )


def rank_rejected_vehicles(
    records_df: DataFrame, top: int = 10, markers: Sequence[str] = FAILURE_MARKERS
) -> DataFrame:
    """Return the ``top`` vehicles rejected in the most files, per market and dataset."""
    distinct_marker_count = sum(
        F.max(F.array_contains("found", marker).cast("bigint")) for marker in markers
    )
    vehicle_counts_df = (
        computed_once(
            records_df, "found", failures.find_markers_in_record(markers=markers)
        )
        .withColumns(
            {"market": paths.market(), "vehicle_id": values.parse_cell("cells[0]")}
        )
        .filter(
            (F.size("cells") > 1)
            & (F.size("found") > 0)
            & F.col("vehicle_id").isNotNull()
        )
        .groupBy("market", "dataset", "vehicle_id")
        .agg(
            F.count_distinct("path").alias("files"),
            F.count("*").alias("records"),
            distinct_marker_count.alias("markers"),
        )
    )
    order_by = [F.desc("files"), F.desc("records"), "vehicle_id"]
    return top_n_per_group(
        vehicle_counts_df, ["market", "dataset"], order_by, top
    ).select("market", "dataset", "place", "vehicle_id", "files", "records", "markers")
