"""Replay stored rows through a streaming job, to backfill its table or to test it."""

import json
import uuid
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from zonetally.storage import HadoopPath


def replay_as_stream(df: DataFrame, staging_dir: str, batches: int = 3) -> DataFrame:
    """Return ``df`` as a file stream of approximately ``batches`` micro-batches.

    Rows are written to ``staging_dir`` once. Later calls reuse those files, so a job can resume.
    """
    spark = df.sparkSession
    metadata_path = HadoopPath(spark, f"{staging_dir}/copy.json")
    if not metadata_path.exists():
        data_path = f"{staging_dir}/{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", ceil(df.count() / batches)).parquet(
            data_path
        )
        num_files = len(spark.read.schema(df.schema).parquet(data_path).inputFiles())
        metadata_path.publish_text(
            json.dumps({"files": data_path, "per_batch": max(num_files // batches, 1)})
        )
    metadata = json.loads(metadata_path.read_text())
    reader = spark.readStream.option("maxFilesPerTrigger", metadata["per_batch"])
    return reader.schema(df.schema).parquet(metadata["files"])


def run_until_caught_up(writer: DataStreamWriter, checkpoint_location: str) -> None:
    """Process all data available since the last checkpoint, then stop."""
    writer = writer.option("checkpointLocation", checkpoint_location)
    writer.trigger(availableNow=True).start().awaitTermination()
