"""Count the tokens in documents from their pre-tokens, without materializing token ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions.columns import coalesce_zero
from zonetally.llm.texts import (
    Texts,
    iter_chunks,
    to_python_list,
    lengths_to_offsets,
    make_struct_array,
    make_text_udf,
)
from zonetally.llm.tokenizing import load_encoder
from zonetally.llm.workers import WorkerSingleton
from zonetally.workspace import materialize_to_parquet

# Maximum number of pre-tokens to broadcast. A long one counts once per 32 bytes, rounded up.
COMMON_PRE_TOKENS = 1 << 19
_CHUNK_BYTES = 4 << 20


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row.

    Each distinct pre-token in the corpus is tokenized once. Its piece count is joined to the
    pre-token frequencies of each document and summed. Common pre-tokens would be hot keys, so
    they are broadcast and joined map-side; only the rare ones are shuffled.

    Null and empty texts have a count of 0. Duplicate rows and null ids each get their own row.
    """
    encoder = load_encoder(documents.sparkSession, tokenizer_path)
    piece_counts = materialize_to_parquet(_count_pieces(documents, encoder), "pieces")
    partial_counts = materialize_to_parquet(
        _count_common_tokens(
            documents, encoder, _collect_common_pre_tokens(piece_counts)
        ),
        "frequencies",
    )
    rare_counts = (
        partial_counts.select("row", F.inline("rare"))
        .join(piece_counts.select("pre_token", "n_pieces"), "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("occurrences") * F.col("n_pieces")).alias("rare_tokens"))
    )
    n_tokens = F.col("common_tokens") + coalesce_zero("rare_tokens")
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _count_pieces(documents: DataFrame, encoder: WorkerSingleton) -> DataFrame:
    """Return each distinct ``pre_token`` with its document frequency and ``n_pieces``."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_chunks(batch["text"], _CHUNK_BYTES):
                distinct, _ = encoder.get().pre_tokens(texts).frequencies()
                counts = np.bincount(distinct.ids, minlength=len(distinct.vocabulary))
                doc_freqs = pa.record_batch(
                    {"pre_token": distinct.vocabulary, "holders": counts}
                )
                yield doc_freqs.filter(counts > 0)

    @F.arrow_udf("long")
    def count_pieces_udf(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(encoder.get().count(to_python_list(pre_tokens)), pa.int64())

    return (
        documents.select("text")
        .mapInArrow(count_doc_frequencies, "pre_token string, holders long")
        .groupBy("pre_token")
        .agg(F.sum("holders").alias("holders"))
        .withColumn("n_pieces", count_pieces_udf("pre_token"))
    )


def _collect_common_pre_tokens(piece_counts: DataFrame) -> pa.Table:
    """Collect the top document-frequency buckets of pre-tokens that fit the broadcast limit."""
    bucketed = piece_counts.withColumn("magnitude", F.floor(4 * F.log2("holders")))
    bucket_size = F.sum(F.ceil(F.octet_length("pre_token") / 32))
    buckets = sorted(
        bucketed.groupBy("magnitude").agg(bucket_size).collect(), reverse=True
    )
    cum_sizes = np.cumsum([size for _, size in buckets])
    selected = [
        bucket for (bucket, _), n in zip(buckets, cum_sizes) if n <= COMMON_PRE_TOKENS
    ]
    common = bucketed.filter(F.col("magnitude").isin(selected))
    return common.select("pre_token", "n_pieces").toArrow()


def _lookup_piece_counts(pre_tokens: pa.Array, common: pa.Table) -> np.ndarray:
    """Look up ``n_pieces`` for distinct pre-tokens, returning -1 for rare ones.

    The hash table is built on ``pre_tokens`` rather than on ``common``.
    """
    indices = pc.index_in(common["pre_token"], pre_tokens).fill_null(len(pre_tokens))
    n_pieces = np.full(len(pre_tokens) + 1, -1)
    n_pieces[indices.to_numpy()] = common["n_pieces"].to_numpy()
    return n_pieces[:-1]


def _count_common_tokens(
    documents: DataFrame, encoder: WorkerSingleton, common: pa.Table
) -> DataFrame:
    """Per ``row`` id, count the tokens of common pre-tokens and the frequencies of rare ones."""
    common_broadcast = documents.sparkSession.sparkContext.broadcast(common)

    def count_chunk(texts: Texts) -> pa.Array:
        distinct, occurrences = encoder.get().pre_tokens(texts).frequencies()
        vocabulary = distinct.vocabulary.cast(pa.string())
        n_pieces = _lookup_piece_counts(vocabulary, common_broadcast.value)[
            distinct.ids
        ]
        is_rare = n_pieces < 0
        rare_pre_tokens = vocabulary.take(distinct.ids[is_rare])
        rare_freqs = make_struct_array(
            pre_token=rare_pre_tokens, occurrences=occurrences[is_rare]
        )
        return make_struct_array(
            n_bytes=np.diff(texts.offsets),
            common_tokens=distinct.total(np.where(is_rare, 0, occurrences * n_pieces)),
            rare=pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[distinct.offsets], rare_freqs
            ),
        )

    return_type = """n_bytes long, common_tokens long,
        rare array<struct<pre_token: string, occurrences: long>>"""
    counts = make_text_udf(count_chunk, return_type, _CHUNK_BYTES)("text")
    return documents.select("doc_id", counts.alias("counted")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "counted.*"
    )
