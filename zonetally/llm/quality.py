"""Quality filters with thresholds learned per language and source.

Each measure is summarised in a logarithmic quantile sketch (Masson, Rim and Lee, "DDSketch",
2019). Sketches store a count per bucket, so they merge by addition and do not depend on
partitioning. A document fails if a measure falls far outside its group's interquartile range.
Unlike a percentile cutoff, this rejects nothing from a group with no low-quality documents.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetally.llm.rows import row_key, wrap_rows_in_struct
from zonetally.llm.texts import (
    WHITE_SPACE,
    Pieces,
    Texts,
    owners,
    mark_run_starts,
    make_struct_array,
    make_text_udf,
)
from zonetally.operators.skew import LookupTable, join_lookup
from zonetally.workspace import checkpoint, materialize_to_parquet


class Measure(NamedTuple):
    """A quality measure. ``least_spread`` is a floor on the IQR for groups with little variance."""

    formula: str
    least_spread: float
    bounded_below: bool = False


MEASURES = {
    "word_length": Measure("try_divide(word_chars, n_words)", 0.6, bounded_below=True),
    "symbols": Measure("try_divide(n_symbols, word_chars)", 0.015),
    "capitals": Measure("try_divide(n_capitals, word_chars)", 0.06),
    "repeated_lines": Measure("try_divide(n_dup_lines, n_lines)", 0.25),
    "repeated_words": Measure("try_divide(n_repeat_words, n_words)", 0.15),
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratio of a bucket's upper bound to its lower bound; gives about 1% relative quantile error.
_GAMMA = 1.02
# Smaller values, including 0, are clamped to the lowest bucket.
_MIN_SKETCH_VALUE = 1e-6
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_COUNTS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_capitals long, n_lines long,
    n_dup_lines long, n_repeat_words long"""


def evaluate_quality(
    documents: DataFrame, reach: float = 3.0, min_group_size: int = 100
) -> DataFrame:
    """Return ``doc_id``, the ``measure_texts`` counts, ``base_failed``, ``outliers`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or
    more than half of its words are in repeated windows. ``outliers`` lists the measures outside
    the ``compute_thresholds`` limits for the row's ``lang`` and ``source``, with null treated as
    a regular grouping value. A row is kept if it passes both checks. Duplicate rows are counted
    and returned individually.
    """
    return _apply_quality_rules(documents, reach, min_group_size).drop("key")


def drop_low_quality(
    documents: DataFrame, reach: float = 3.0, min_group_size: int = 100
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    rejected = LookupTable(
        _apply_quality_rules(documents, reach, min_group_size)
        .filter("NOT kept")
        .select("key")
    )
    return (
        wrap_rows_in_struct(documents, _document_key())
        .join(rejected.hinted, "key", "left_anti")
        .select("row.*")
    )


def measure_texts(text: Column | str) -> Column:
    """Return a struct of counts, splitting words on ASCII whitespace and lines on line feeds.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>`` and
    ``n_capitals`` A to Z. ``n_lines`` counts non-blank lines, ``n_dup_lines`` those that duplicate
    an earlier line, and ``n_repeat_words`` the words in any 3-word window that occurs at least twice.
    """
    return make_text_udf(_counts, _COUNTS_SCHEMA)(text)


def build_sketches(text_stats: DataFrame) -> DataFrame:
    """Build quantile sketches as rows of ``lang``, ``source``, ``measure``, ``bucket``, ``count``.

    Sketch tables can be merged with a union, so a corpus can be processed incrementally.
    """
    values = text_stats.select("lang", "source", F.inline(_measure_values())).dropna(
        subset="value"
    )
    bucket = F.round(F.log(_GAMMA, F.greatest("value", F.lit(_MIN_SKETCH_VALUE)))).cast(
        "int"
    )
    return values.groupBy("lang", "source", "measure", bucket.alias("bucket")).count()


def compute_thresholds(
    sketches: DataFrame, reach: float = 3.0, min_group_size: int = 100
) -> DataFrame:
    """Return ``limits``, a ``low`` and ``high`` per measure, for each ``group`` (language, source).

    Limits are ``reach`` interquartile ranges outside the quartiles. A group with fewer than
    ``min_group_size`` documents falls back to its language's merged sketch, or to the whole corpus
    if that is also too small.
    """
    merged = sketches.groupingSets(
        [["measure", "bucket", *scope] for scope in (["lang", "source"], ["lang"], [])],
        *["measure", "bucket", "lang", "source"],
    ).agg(F.sum("count").alias("count"), F.grouping_id().alias("level"))
    scoped = merged.withColumn("scope", F.struct("level", "lang", "source"))
    sketch_window = Window.partitionBy("scope", "measure")
    cdf = F.sum("count").over(sketch_window.orderBy("bucket")) / F.sum("count").over(
        sketch_window
    )
    q1, q3 = [
        F.pow(F.lit(_GAMMA), F.min(F.when(F.col("share") >= quartile, F.col("bucket"))))
        for quartile in (0.25, 0.75)
    ]
    margin = reach * F.greatest(q3 - q1, _get_measure_setting("least_spread"))
    low = F.when(_get_measure_setting("bounded_below"), q1 - margin)
    high = q3 + margin
    bounds = F.struct(low.alias("low"), high.alias("high"))
    limits = checkpoint(
        scoped.withColumn("share", cdf)
        .groupBy("scope", "measure")
        .agg(F.sum("count").alias("size"), bounds.alias("bounds"))
        .groupBy("scope")
        .agg(
            F.max("size").alias("size"),
            F.map_from_entries(F.collect_list(F.struct("measure", "bounds"))).alias(
                "limits"
            ),
        )
    )
    own_scope = F.col("scope")
    language_scope = own_scope.withField("level", F.lit(1)).withField(
        "source", F.lit(None)
    )
    corpus_scope = language_scope.withField("level", F.lit(3)).withField(
        "lang", F.lit(None)
    )
    candidate_scopes = limits.filter(own_scope["level"] == 0).select(
        own_scope.dropFields("level").alias("group"),
        F.explode(F.array(own_scope, language_scope, corpus_scope)).alias("scope"),
    )
    eligible_limits = limits.filter(
        (F.col("size") >= min_group_size) | (own_scope["level"] == 3)
    )
    most_specific_limits = F.min_by("limits", "scope.level").alias("limits")
    return (
        join_lookup(candidate_scopes, eligible_limits, ["scope"])
        .groupBy("group")
        .agg(most_specific_limits)
    )


def _document_key() -> Column:
    return row_key("doc_id", "text", "lang", "source")


def _apply_quality_rules(
    documents: DataFrame, reach: float, min_group_size: int
) -> DataFrame:
    with_counts = documents.select(
        _document_key(), "lang", "source", measure_texts("text").alias("counts")
    )
    text_stats = materialize_to_parquet(
        with_counts.select("key", "lang", "source", "counts.*"), "quality"
    )
    with_group = text_stats.withColumn("group", F.struct("lang", "source"))
    with_limits = join_lookup(
        with_group,
        compute_thresholds(build_sketches(text_stats), reach, min_group_size),
        ["group"],
        "left",
    )

    def is_outlier(measurement: Column) -> Column:
        limits = F.try_element_at("limits", measurement["measure"])
        return (measurement["value"] < limits["low"]) | (
            measurement["value"] > limits["high"]
        )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return with_limits.select(
        "key",
        F.col("key.id").alias("doc_id"),
        *with_counts.select("counts.*").columns,
        ((n_words < MIN_WORDS) | is_repetitive).alias("base_failed"),
        F.filter(_measure_values(), is_outlier)["measure"].alias("outliers"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))


def _measure_values() -> Column:
    struct_exprs = [
        f"struct('{name}' AS measure, {m.formula} AS value)"
        for name, m in MEASURES.items()
    ]
    return F.array(*map(F.expr, struct_exprs))


def _get_measure_setting(field: str) -> Column:
    entries = [
        part for name, m in MEASURES.items() for part in (name, getattr(m, field))
    ]
    return F.create_map(*map(F.lit, entries))[F.col("measure")]


def _counts(texts: Texts) -> pa.Array:
    words = texts.split()
    lines, line_counts = texts.split(b"\n").frequencies()
    distinct_lines = Texts.of(lines.vocabulary)
    is_nonblank = (distinct_lines.count(WHITE_SPACE) < np.diff(distinct_lines.offsets))[
        lines.ids
    ]
    return make_struct_array(
        n_words=words.counts,
        word_chars=np.diff(texts.offsets)
        - texts.count(WHITE_SPACE + _CONTINUATION_BYTES),
        n_symbols=texts.count(_SYMBOLS),
        n_capitals=texts.count(string.ascii_uppercase.encode()),
        n_lines=lines.total(is_nonblank * line_counts),
        n_dup_lines=lines.total(is_nonblank * (line_counts - 1)),
        n_repeat_words=words.total(_count_words_in_repeated_windows(words)),
    )


def _count_words_in_repeated_windows(words: Pieces, width: int = 3) -> np.ndarray:
    """Return a mask of the words in any ``width``-word window that repeats within its text.

    Uses partition refinement: windows are grouped by text, then the groups are split one word at
    a time, discarding singletons at each step.
    """
    text_indices = owners(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + width <= words.offsets[text_indices + 1]
    )
    group_ids = text_indices[starts]
    for position in range(width):
        keys = group_ids << 32 | words.ids[starts + position]
        order = np.argsort(keys)
        is_run_start = mark_run_starts(keys[order])
        is_repeated = ~(is_run_start & np.append(is_run_start[1:], True))
        starts = starts[order[is_repeated]]
        group_ids = np.cumsum(is_run_start)[is_repeated]
    mask = np.zeros(len(text_indices), bool)
    mask[starts[:, None] + np.arange(width)] = True
    return mask
