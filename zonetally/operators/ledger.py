"""An incrementally updated table with one current reconciliation row per file.

Each row records when the file's three copies and its manifest landed. An object is read only if
it is newer than the stored timestamp, so updates are idempotent and order-independent.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.functions import paths, times
from zonetally.lake import Lake, select_copies_and_manifests
from zonetally.operators import manifests
from zonetally.operators.scan import scan_files
from zonetally.sinks.versioned import KeyedTable
from zonetally.zones import DATA_ZONES, SOURCE, in_zone, pivot_by_zone, zone_column_name

_STAGES = (SOURCE, *DATA_ZONES)
_RECORD_COUNT_COLUMNS = [zone_column_name(stage, "records") for stage in _STAGES]
_LANDED_AT_COLUMNS = [zone_column_name(stage, "landed_at") for stage in _STAGES]


class Ledger:
    """Reconciliation table at ``root``. Each row records the first and last run that wrote it."""

    def __init__(self, spark: SparkSession, root: str):
        fields = [
            "path string, table_name string, first_run int, last_run int",
            *[f"{name} bigint" for name in _RECORD_COUNT_COLUMNS],
            *[f"{name} timestamp_ntz" for name in _LANDED_AT_COLUMNS],
        ]
        self.table = KeyedTable(spark, root, ", ".join(fields), ["path"])

    def read(self) -> DataFrame:
        """Return a row for each file with at least one copy. Missing stages have null counts."""
        state = (
            F.when(F.exists(F.array(*_RECORD_COUNT_COLUMNS), F.isnull), "incomplete")
            .when(
                F.least(*_RECORD_COUNT_COLUMNS) == F.greatest(*_RECORD_COUNT_COLUMNS),
                "balanced",
            )
            .otherwise("unbalanced")
        )
        return (
            self.table.read()
            .filter(F.col("first_run").isNotNull())
            .withColumns(
                {"state": state, "last_landed_at": F.greatest(*_LANDED_AT_COLUMNS)}
            )
            .withColumnRenamed(zone_column_name(SOURCE, "records"), "source_count")
        )

    @property
    def last_run(self) -> int:
        return self.table.progress.get("run", 0)

    def catch_up(
        self, lake: Lake, run: int, landed_before: datetime | None = None
    ) -> None:
        """Ingest unprocessed lake objects as a scheduled run, optionally up to ``landed_before``.

        The rows and the run number are committed atomically, so an interrupted run leaves the
        table unchanged and can be retried, and a completed run is skipped.
        """
        objects_df = lake.zones.objects
        if landed_before is not None:
            objects_df = objects_df.filter(
                F.col("landed_at") < times.timestamp_literal(landed_before)
            )
        if run > self.last_run:
            self._apply(lake, objects_df, run)

    def update(self, lake: Lake, arrivals_df: DataFrame) -> None:
        """Upsert the rows that have newer objects in ``arrivals_df``, using the next run number."""
        self._apply(lake, arrivals_df, self.last_run + 1)

    def _apply(self, lake: Lake, arrivals_df: DataFrame, run: int) -> None:
        stored_df = self.table.read()
        scan = scan_files(lake.zones, _find_new_arrivals(lake, arrivals_df, stored_df))
        source_counts_df = manifests.source_counts(scan.where(paths.is_manifest()))
        record_count = F.when(paths.is_manifest(), F.col("source_count")).otherwise(
            F.col("records")
        )
        updates_df = (
            scan.counts()
            .join(source_counts_df, "path", "left")
            .withColumns(
                {
                    "path": paths.data_path(),
                    "zone": F.col("stage"),
                    "records": record_count,
                }
            )
            .groupBy("path", "table_name")
            .agg(
                *pivot_by_zone("records", _STAGES), *pivot_by_zone("landed_at", _STAGES)
            )
        )
        self.table.upsert(_merged(updates_df, stored_df, run), run=run)


def _find_new_arrivals(
    lake: Lake, arrivals_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return copies and manifests of routed files that are missing or older in ``stored_df``."""
    latest_df = (
        arrivals_df.filter(in_zone(*DATA_ZONES))
        .groupBy("path", "zone")
        .agg(F.max("landed_at").alias("landed_at"))
    )
    stored_times_df = stored_df.select(
        "path",
        F.map_from_arrays(F.lit(list(_STAGES)), F.array(*_LANDED_AT_COLUMNS)).alias(
            "known"
        ),
    )
    stored_landed_at = F.col("known")[F.col("stage")]
    return (
        lake.routed(select_copies_and_manifests(latest_df))
        .join(stored_times_df, "path", "left")
        .filter(stored_landed_at.isNull() | (stored_landed_at < F.col("landed_at")))
        .select(
            F.col("object").alias("path"), "zone", "stage", "landed_at", "table_name"
        )
    )


def _merged(updates_df: DataFrame, stored_df: DataFrame, run: int) -> DataFrame:
    merged_cols = {}
    for count_col, landed_at_col in zip(_RECORD_COUNT_COLUMNS, _LANDED_AT_COLUMNS):
        is_unchanged = F.col(landed_at_col).isNull()
        merged_cols[count_col] = F.when(
            is_unchanged, F.col(f"old.{count_col}")
        ).otherwise(F.col(count_col))
        merged_cols[landed_at_col] = F.coalesce(landed_at_col, f"old.{landed_at_col}")
    has_copy = F.coalesce(*_LANDED_AT_COLUMNS[1:]).isNotNull()
    first_run = F.coalesce("old.first_run", F.when(has_copy, run))
    old_df = stored_df.select("path", F.struct("*").alias("old"))
    return updates_df.join(old_df, "path", "left").withColumns(
        {**merged_cols, "first_run": first_run, "last_run": F.lit(run)}
    )
