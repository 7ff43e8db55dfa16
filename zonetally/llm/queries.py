"""Queries that run each operator over a full table with production settings.

The data directory contains the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.functions.columns import typed_literal
from zonetally.llm.decontamination import find_contamination
from zonetally.llm.main_text import extract_main_text
from zonetally.llm.near_duplicates import near_duplicate_classes
from zonetally.llm.packing import split_documents, pack
from zonetally.llm.personal_data import PATTERNS, find_personal_data
from zonetally.llm.quality import evaluate_quality
from zonetally.llm.token_counts import count_tokens
from zonetally.llm.token_files import read_token_files, write_token_files
from zonetally.llm.tokenizing import TOKEN_ID_DTYPE
from zonetally.llm.toxicity import score_toxicity, train_toxicity
from zonetally.llm.url_filter import (
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from zonetally.workspace import new_folder_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 2048

# Site block and allow rules as (action, host, path prefix).
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
# URL patterns for gambling, pharma spam, adult sites and ad servers.
BLOCKED_PATTERNS = [
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^cheap^pills^",
    "^viagra^",
    "^porn^",
    "^xxx^",
    "^ads^track",
    "^adserver^",
    "/banners/*.gif^",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and hash of the matching items."""
    tables = [read_table(spark, data_dir, name) for name in ("documents", "benchmark")]
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("matches").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("matches.item_id"), ","), 256).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write documents to token files, then read back each one's offset, length and checksum."""
    folder = folder or new_folder_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(documents, folder, get_tokenizer_path(BYTE_TOKENIZER))
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, and the site rule that applied, if any."""
    site_rules = [dict(zip(("action", "host", "path"), rule)) for rule in SITE_RULES]
    site_rules = typed_literal(
        site_rules, "array<struct<action: string, host: string, path: string>>"
    )
    patterns = F.explode(F.lit(BLOCKED_PATTERNS)).alias("pattern")
    one_row = spark.range(1, numPartitions=1)
    rules = build_site_rules(one_row.select(F.inline(site_rules))).union(
        build_pattern_rules(one_row.select(F.lit("block").alias("action"), patterns))
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules).drop("pattern")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, and whether it passes for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    outliers = F.array_join("outliers", ",").alias("outliers")
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", outliers)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.85 similarity and flag each cluster's representative."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"), percent=85)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII and revealing-term spans, with counts by entity kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Split and pack the given documents, replacing each piece's token IDs with a checksum."""
    pieces = split_documents(
        documents, get_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 20% of the labels held out."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(documents, train_toxicity(documents, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
