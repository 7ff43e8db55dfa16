"""Shared storage for checkpoints and temporary files.

All intermediate data is written under ``spark.checkpoint.dir``, which every executor can
access, so losing an executor never loses data.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from zonetally.storage import Folder, HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Folder levels that each stage descends before repartitioning the subfolders across tasks.
_DELETE_STAGE_DEPTHS = (2, 4)
# Deletion is I/O-bound, so each task deletes several subfolders concurrently.
_MAX_CONCURRENT_DELETES = 8


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or _create_local_folder(sc.master)
        )
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique subfolder path in the shared folder, without creating the subfolder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder path and delete it on exit; no result may still depend on it."""
    folder = new_folder_path(spark, purpose)
    try:
        yield folder
    finally:
        HadoopPath(spark, folder).delete()


@contextmanager
def working_tree(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a ``working_folder`` for more files than a single process can delete quickly.

    Spark tasks list and delete its subfolders in parallel, deepest first.
    """
    with working_folder(spark, purpose) as folder:
        yield folder
        tree = Folder.at(spark, folder)

        def delete_subfolder(subfolder: str) -> None:
            # A previous task attempt may have already deleted it.
            with suppress(FileNotFoundError):
                tree.filesystem.delete_dir(tree.locate(subfolder))

        def delete_subfolders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(_MAX_CONCURRENT_DELETES) as pool:
                for batch in batches:
                    list(pool.map(delete_subfolder, batch["path"].to_pylist()))
                    yield batch

        stage_dfs = [spark.range(1, numPartitions=1).selectExpr("'' AS path")]
        for levels in _DELETE_STAGE_DEPTHS:
            subfolders_df = stage_dfs[-1].mapInArrow(
                partial(_list_subfolders, tree, levels), "path string"
            )
            stage_dfs.append(
                subfolders_df.repartition(spark.sparkContext.defaultParallelism, "path")
            )
        for subfolders_df in reversed(stage_dfs[1:]):
            subfolders_df.mapInArrow(delete_subfolders, "path string").write.format(
                "noop"
            ).mode("append").save()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to reliable storage and return the checkpointed DataFrame."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``frame`` and return it with aggregate ``metrics`` observed in the same job."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(frame.observe(observation, *metric_cols)), observation.get


def materialize_to_parquet(frame: DataFrame, purpose: str) -> DataFrame:
    """Write to Parquet and read back. Slower than ``checkpoint``, but gives accurate size stats."""
    spark = frame.sparkSession
    output_path = new_folder_path(spark, purpose)
    frame.write.parquet(output_path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(output_path)


def _list_subfolders(
    tree: Folder, levels: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the subfolders exactly ``levels`` levels below each input ``path``."""
    for batch in batches:
        for start_path in batch["path"].to_pylist():
            subfolders = [start_path]
            for _ in range(levels):
                entries = (entry for path in subfolders for entry in tree.entries(path))
                subfolders = [
                    info.path[len(tree.root) + 1 :]
                    for info in entries
                    if not info.is_file
                ]
            yield pa.record_batch({"path": pa.array(subfolders, pa.string())})


def _create_local_folder(master: str) -> str:
    """Create a temporary folder for a local-mode session; raise for any other master."""
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", master):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor of {master} can reach"
        )
    folder = tempfile.mkdtemp(prefix="zonetally-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
