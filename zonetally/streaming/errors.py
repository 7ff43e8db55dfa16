"""Incrementally update failure counts while error files are still being written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from zonetally.functions import paths
from zonetally.operators import rejects
from zonetally.operators.skew import prefilter_by_keys
from zonetally.sinks.versioned import KeyedTable
from zonetally.sources.line_tables import LineTable
from zonetally.sources.snapshot import LINES_SCHEMA
from zonetally.workspace import checkpoint, checkpoint_with_metrics
from zonetally.zones import REJECT_ZONES, in_zone

_FILE_KEY = ["path", "zone"]
_NUM_BUCKETS = 4096
_COUNTS_SCHEMA = (
    "dataset string, zone string, marker string, hits bigint, records bigint"
)


class ErrorCounts:
    """Maintains ``totals`` per dataset, zone and marker, and the two tables they are derived from.

    A late-arriving line can open or close a quoted field and change how all later lines parse.
    All lines are therefore stored, and each batch recomputes counts for only the affected files.
    Lines are sorted by a hash bucket of their file key, so a batch skips the row groups of
    other buckets and scans the rest once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._lines = KeyedTable(
            spark,
            f"{root}/lines",
            f"{LINES_SCHEMA}, bucket int",
            [*_FILE_KEY, "line_no"],
        )
        self._files = KeyedTable(
            spark,
            f"{root}/files",
            f"path string, {_COUNTS_SCHEMA}",
            [*_FILE_KEY, "marker"],
        )
        self.totals = KeyedTable(
            spark,
            f"{root}/totals",
            f"{_COUNTS_SCHEMA}, files bigint",
            ["dataset", "zone", "marker"],
        )

    def update(self, lines: DataFrame) -> None:
        """Ingest a batch of lines, skipping those already stored, and refresh the counts."""
        lines = lines.withColumn("bucket", F.pmod(F.hash(*_FILE_KEY), _NUM_BUCKETS))
        affected_files_df, metrics = checkpoint_with_metrics(
            lines.select(*_FILE_KEY, "bucket").distinct(),
            buckets=F.collect_set("bucket"),
        )
        bucket_lines_df = self._lines.read().filter(
            F.col("bucket").isin(list(metrics["buckets"]))
        )
        existing_df = checkpoint(
            prefilter_by_keys(bucket_lines_df, affected_files_df, _FILE_KEY)
        )
        new_df = checkpoint(
            lines.distinct().join(existing_df.hint("merge"), self._lines.key, "anti")
        )
        self._lines.insert(new_df.orderBy("bucket", *self._lines.key))
        records_df = rejects.read_reject_records(
            LineTable(affected_files_df, existing_df.unionByName(new_df))
        )
        self._files.upsert(rejects.count_hits_per_file(records_df))
        self.totals.replace(
            self._files.read()
            .filter(F.col("hits") > 0)
            .groupBy(*self.totals.key)
            .agg(
                F.sum("hits").alias("hits"),
                F.sum("records").alias("records"),
                F.count("*").alias("files"),
            )
        )


def count_errors(lines: DataFrame, counts: ErrorCounts) -> DataStreamWriter:
    """Update ``counts`` from a stream of error file lines, which may arrive out of order."""
    reject_lines_df = lines.filter(in_zone(*REJECT_ZONES) & paths.is_csv())
    return reject_lines_df.writeStream.foreachBatch(
        lambda batch_df, _: counts.update(batch_df)
    )
