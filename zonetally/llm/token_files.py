"""Store token ids in compressed files that support random access by document.

An output folder contains:

- ``tokens/``: seekable zstd files with one frame per document, in ascending ``doc_id`` order;
- ``index/``: a Parquet table with the file and frame of each document;
- ``files/``: a Parquet table with the id width and global token offset of each file. It is written
  last, so its presence marks the folder as complete.

Every task attempt writes to a unique file name, and Spark commits the index rows of only one
attempt. Orphaned files from a lost executor are therefore never read.
"""

import io
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonetally.llm.seekable import FrameReader, FrameWriter
from zonetally.llm.texts import CHUNK_BYTES, iter_chunks
from zonetally.llm.tokenizing import TOKEN_ID_DTYPE, load_encoder
from zonetally.operators.skew import LookupTable, spread
from zonetally.storage import Folder

_READ_AHEAD_BYTES = 1 << 18


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    files: int | None = None,
    level: int = 3,
) -> None:
    """Encode every row, append ``end_id``, and write the token ids to ``folder``.

    The folder must not already contain token output. ``files`` is the number of files to write
    and defaults to one per shuffle partition. A null or empty text is stored as just the end id.
    Null ids sort first; rows with duplicate ids are all stored, ordered by a hash of their text.
    Empty input produces a folder without token files.
    """
    spark = documents.sparkSession
    encoder = load_encoder(spark, tokenizer_path)
    max_id = max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
    id_dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
    target = Folder.at(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task = TaskContext.get()
        file_name = f"tokens/part-{task.partitionId():08d}-{task.taskAttemptId()}.zst"
        with target.create(file_name) as stream:
            writer = FrameWriter(stream, level)
            for batch in chain([first_batch], batches):
                for rows, texts in iter_chunks(batch["text"]):
                    encoded = encoder.get().encode(texts, end_id)
                    encoded = [np.frombuffer(ids, TOKEN_ID_DTYPE) for ids in encoded]
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][rows],
                            "file": [file_name] * len(encoded),
                            "frame": [
                                writer.add(ids.astype(id_dtype).tobytes())
                                for ids in encoded
                            ],
                            "n_tokens": [len(ids) for ids in encoded],
                        }
                    )
            writer.finish()

    sort_keys = ["doc_id", "tie"]
    (
        documents.select(
            F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
        )
        .repartitionByRange(*([files] if files else []), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition, "doc_id long, file string, frame long, n_tokens long"
        )
        .write.parquet(f"{folder}/index")
    )
    sizes = (
        spark.read.parquet(f"{folder}/index")
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n"))
    )
    sizes.select(
        "file",
        (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("file_start"),
        F.lit(id_dtype.itemsize).alias("id_bytes"),
    ).write.parquet(f"{folder}/files")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset) and ``ids`` (32-bit little-endian).

    If ``doc_ids`` is given, only the frames for its ``doc_id`` values are read, and unknown ids
    are ignored. A checksum mismatch in a frame fails the job.
    """
    source = Folder.at(spark, folder)
    index = spark.read.parquet(f"{folder}/index").drop("n_tokens")
    if doc_ids is not None:
        requested_ids = doc_ids.select(F.col("doc_id").alias("asked")).distinct()
        index = index.join(
            requested_ids, F.col("doc_id").eqNullSafe(F.col("asked")), "left_semi"
        )
    files = LookupTable(spark.read.parquet(f"{folder}/files"))
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})

    def read_documents(entries: Iterator[dict]) -> Iterator[dict]:
        for file_name, file_entries in groupby(entries, itemgetter("file")):
            with source.open(file_name) as file:
                reader = FrameReader(io.BufferedReader(file, _READ_AHEAD_BYTES))
                for entry in file_entries:
                    frame, width = entry["frame"], entry["id_bytes"]
                    ids = np.frombuffer(reader.read(frame), f"<u{width}").astype(
                        TOKEN_ID_DTYPE
                    )
                    start = entry["file_start"] + reader.starts[frame] // width
                    yield {
                        "doc_id": entry["doc_id"],
                        "start": start,
                        "ids": ids.tobytes(),
                    }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for document in read_documents(
            chain.from_iterable(batch.to_pylist() for batch in batches)
        ):
            buffer.append(document)
            buffered_bytes += len(document["ids"])
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return (
        spread(index.join(files.hinted, "file"), "file", tasks=files.measured["rows"])
        .sortWithinPartitions("file", "frame")
        .mapInArrow(read_partition, "doc_id long, start long, ids binary")
    )
