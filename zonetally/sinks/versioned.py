"""Parquet tables with atomic commits, for jobs that must tolerate interruption.

Each change is written to its own folder and then committed by publishing a small numbered
version file. Readers see the previous version until that file exists. A table supports only
one writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonetally.functions.columns import create_empty_df, coalesce_zero
from zonetally.lake import SERIES_KEYS, count_warehouse_rows
from zonetally.operators.checks import require_no_violations
from zonetally.operators.skew import join_lookup
from zonetally.sinks.tables import conform_to_schema
from zonetally.storage import HadoopPath

# Every change adds a layer of files. Above this threshold, the newest layers are compacted.
MAX_LAYERS = 8


class _Layer(NamedTuple):
    folder: str
    rows: int
    overrides: bool


class _Version(NamedTuple):
    number: int
    layers: list[_Layer]
    progress: dict


class KeyedTable:
    """A merge-on-read table with one current row per key. Upserts write only the changed rows."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Sequence[str]):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)

    @property
    def version(self) -> int:
        """The number of committed changes."""
        return self._current().number

    @property
    def progress(self) -> dict:
        """The progress metadata committed with the last ``upsert``."""
        return self._current().progress

    def read(self) -> DataFrame:
        return self._merged(self._current().layers)

    def upsert(self, rows: DataFrame, **progress: object) -> None:
        """Insert or replace rows, one per key, and record ``progress`` in the same atomic commit.

        The table is unchanged if both ``rows`` and ``progress`` are empty.
        """
        self._add(self._write(rows, overrides=True), progress)

    def insert(self, rows: DataFrame) -> None:
        """Insert rows whose keys are all new, avoiding the merge on read that ``upsert`` needs."""
        self._add(self._write(rows, overrides=False), {})

    def replace(self, rows: DataFrame) -> None:
        """Replace the entire table with ``rows``."""
        self._publish(
            _Version(self.version + 1, [self._write(rows, overrides=False)], {})
        )

    def _add(self, layer: _Layer, progress: dict) -> None:
        if layer.rows or progress:
            current = self._current()
            layers = (
                self._folded([*current.layers, layer]) if layer.rows else current.layers
            )
            self._publish(_Version(current.number + 1, layers, progress))

    def _folded(self, layers: list[_Layer]) -> list[_Layer]:
        """Compact the newest layers if there are more than ``MAX_LAYERS``.

        To limit write amplification, a layer is rewritten only once the newer layers total at
        least half its row count.
        """
        retained, to_compact = layers[:-1], layers[-1:]
        while retained and retained[-1].rows <= 2 * sum(
            layer.rows for layer in to_compact
        ):
            to_compact.insert(0, retained.pop())
        if len(layers) <= MAX_LAYERS or len(to_compact) == 1:
            return layers
        return [
            *retained,
            self._write(
                self._merged(to_compact), any(layer.overrides for layer in to_compact)
            ),
        ]

    def _merged(self, layers: list[_Layer]) -> DataFrame:
        read_layers = partial(
            _read_folders, self.spark, self.schema, f"{self.root}/layers"
        )
        if not any(layer.overrides for layer in layers[1:]):
            return read_layers([layer.folder for layer in layers])
        layer_dfs = [
            read_layers([layer.folder]).withColumn("layer", F.lit(index))
            for index, layer in enumerate(layers)
        ]
        value_cols = [name for name in self.schema.names if name not in self.key]
        latest_values = F.max_by(F.struct(*value_cols), "layer").alias("newest")
        merged_df = (
            reduce(DataFrame.union, layer_dfs).groupBy(*self.key).agg(latest_values)
        )
        return merged_df.select(*self.key, "newest.*").select(*self.schema.names)

    def _write(self, rows: DataFrame, overrides: bool) -> _Layer:
        folder = uuid.uuid4().hex
        observation = Observation()
        observed_df = conform_to_schema(rows, self.schema).observe(
            observation, F.count("*").alias("rows")
        )
        observed_df.write.parquet(f"{self.root}/layers/{folder}")
        return _Layer(folder, observation.get["rows"], overrides)

    def _current(self) -> _Version:
        latest_path = HadoopPath(
            self.spark, f"{self.root}/versions/*.json"
        ).last_match()
        if latest_path is None:
            return _Version(0, [], {})
        version = _Version(
            **json.loads(HadoopPath(self.spark, latest_path).read_text())
        )
        return version._replace(layers=[_Layer(*layer) for layer in version.layers])

    def _publish(self, version: _Version) -> None:
        version_file = HadoopPath(
            self.spark, f"{self.root}/versions/{version.number:012d}.json"
        )
        version_file.publish_text(json.dumps(version._asdict()))


class StoredWarehouse:
    """Warehouse tables for all markets, each replaced atomically so no partial load is visible.

    Stored rows are immutable. The keyed table ``loads`` maps each table to the folder that holds
    its current rows and to their source delivery.
    """

    _LOADS = (
        "market string, table_name string, delivery_date date, path string,"
        " landed_at timestamp_ntz, load string"
    )
    _ROWS = "market string, table_name string, record_no bigint, cells array<string>, load string"

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._rows_folder = f"{root}/rows"
        self._schema = StructType.fromDDL(self._ROWS)
        self.loads = KeyedTable(spark, f"{root}/loads", self._LOADS, SERIES_KEYS)

    def read(self) -> DataFrame:
        """Return the current rows with the ``path`` of their source delivery."""
        loads_df = self.loads.read().select(*SERIES_KEYS, "load", "path")
        # Collects only one load id per ``replace`` call whose rows are still current.
        load_ids = [row.load for row in loads_df.select("load").distinct().collect()]
        return join_lookup(
            self._read_rows(load_ids), loads_df, [*SERIES_KEYS, "load"]
        ).drop("load")

    def adopt(self, warehouse: DataFrame) -> None:
        """Import existing tables whose source delivery is unknown."""
        null_delivery_cols = dict.fromkeys(
            ["delivery_date", "path", "landed_at"], F.lit(None)
        )
        table_counts_df = count_warehouse_rows(warehouse).withColumnRenamed(
            "warehouse_count", "records"
        )
        self.replace(
            table_counts_df.withColumns(null_delivery_cols),
            warehouse.withColumn("record_no", F.lit(None)),
        )

    def replace(self, tables: DataFrame, rows: DataFrame) -> None:
        """Replace the rows of ``tables``, checking row counts against ``records`` before commit."""
        load_id = uuid.uuid4().hex
        rows = conform_to_schema(rows.withColumn("load", F.lit(load_id)), self._schema)
        rows.write.parquet(f"{self._rows_folder}/{load_id}")
        written_counts_df = tables.join(
            count_warehouse_rows(self._read_rows([load_id])), list(SERIES_KEYS), "left"
        )
        require_no_violations(
            written_counts_df.filter(
                coalesce_zero("warehouse_count") != F.col("records")
            ),
            "Loaded tables differ in size from their source",
        )
        self.loads.upsert(tables.withColumn("load", F.lit(load_id)))

    def _read_rows(self, load_ids: list[str]) -> DataFrame:
        return _read_folders(self._spark, self._schema, self._rows_folder, load_ids)


def _read_folders(
    spark: SparkSession, schema: StructType, parent: str, names: Sequence[str]
) -> DataFrame:
    if not names:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*[f"{parent}/{name}" for name in names])
