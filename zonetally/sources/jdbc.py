"""JDBC source for the audit log."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from zonetally.functions import times

FETCH_SIZE = 1000


@dataclass(frozen=True)
class AuditDatabase:
    """JDBC reader for an audit table with id, timestamp, API name and JSON payload columns.

    ``columns`` holds the database's names for these four columns, and ``text_type`` is its SQL
    type for long text. ``options`` are passed to Spark's JDBC source; put credentials there.
    """

    url: str = field(repr=False)
    table: str = "audit_logs"
    columns: tuple[str, str, str, str] = ("id", "timestamp", "api_name", "payload")
    text_type: str = "TEXT"
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table in parallel, partitioned by id range, casting the payload to text."""
        id_col, timestamp_col, api_name_col, payload_col = self.columns
        min_id, max_id = self._query(
            spark, f"MIN({id_col}) AS low_id, MAX({id_col}) AS high_id"
        ).first()
        partition_options = {
            "partitionColumn": id_col,
            "lowerBound": int(min_id or 0),
            "upperBound": int(max_id or 0),
            "numPartitions": self.connections,
        }
        payload_sql = f"CAST({payload_col} AS {self.text_type}) AS payload_text"
        df = self._query(
            spark,
            f"{id_col}, {timestamp_col}, {api_name_col}, {payload_sql}",
            **partition_options,
        )
        df = df.toDF("id", "timestamp", "api_name", "payload")
        is_tz_aware = isinstance(df.schema["timestamp"].dataType, TimestampType)
        timestamp_ntz = (
            times.to_utc("timestamp")
            if is_tz_aware
            else F.col("timestamp").cast("timestamp_ntz")
        )
        return df.withColumns(
            {"id": F.col("id").cast("bigint"), "timestamp": timestamp_ntz}
        )

    def _query(
        self, spark: SparkSession, columns: str, **options: str | int
    ) -> DataFrame:
        jdbc_options = {
            "fetchsize": FETCH_SIZE,
            "preferTimestampNTZ": True,
            **self.options,
            **options,
        }
        subquery = f"(SELECT {columns} FROM {self.table}) audit_rows"
        return (
            spark.read.format("jdbc")
            .options(url=self.url, dbtable=subquery, **jdbc_options)
            .load()
        )
