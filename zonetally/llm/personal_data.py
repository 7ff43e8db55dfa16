"""Detect and redact personal data (PII) and the terms that could reveal it.

Regexes detect the protected entities. Following Sánchez and Batet ("C-sanitized", 2016), a term
``t`` discloses the fraction ``PMI(c; t) / IC(c)`` of an entity ``c``, where ``IC(c) = -log p(c)``.
Probabilities are estimated over all term occurrences in the corpus: that an occurrence is ``t``,
and that it appears near ``c``. A disclosure of 1 means the term fully identifies the entity.

Implemented entirely in Spark SQL.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetally.functions.columns import computed_once, coalesce_zero
from zonetally.llm.rows import row_key, wrap_rows_in_struct
from zonetally.operators.skew import LookupTable, join_lookup, prefilter_by_keys
from zonetally.workspace import materialize_to_parquet

# The possessive quantifiers and lookbehinds do not affect what matches. They keep Java's regex
# engine linear and prevent stack overflows on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SPAN_KINDS = (*PATTERNS, "term")
_TERM_PATTERN = r"\p{L}{3,}+"


def first_letters(term: Column) -> Column:
    """Generalise a term to its two-letter prefix, such as ``zo*``. Requires no taxonomy."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and replacing revealing terms.

    A term is a lowercased run of three or more letters. It co-occurs with an entity if it is
    within ``context`` characters, with no other match of that kind between them. It is revealing
    if its disclosure is at least ``threshold`` and it co-occurs with the entity in at least
    ``min_texts`` texts with distinct contexts. With fewer texts, it must occur only near the
    entity. ``generalise`` returns a broader replacement, used unless that is also revealing.
    """

    threshold: float = 0.98
    context: int = 120
    min_texts: int = 3
    generalise: Callable[[Column], Column] = first_letters


def find_personal_data(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, sorted by start and then in ``SPAN_KINDS`` order.

    A span has ``kind``, ``start`` and ``end`` (zero-based code points, end exclusive). Matches are
    leftmost and do not overlap within a kind. Invalid matches are dropped: IP octets must be at
    most 255, card numbers need 12 to 19 digits and a valid Luhn checksum, and phone numbers need
    9 to 15 digits. Revealing terms are flagged in all documents, including those that do not
    mention the entity, unless they fall inside another span. Null and empty texts have no spans.
    Duplicate rows each get the full list of spans.
    """
    spans = F.arrays_zip(
        *[F.col("spans")[field].alias(field) for field in ("kind", "start", "end")]
    )
    annotated = _with_spans(documents.select("doc_id", "text"), policy)
    return annotated.select("row.doc_id", F.coalesce(spans, F.array()).alias("spans"))


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return all rows with the spans from ``find_personal_data`` redacted in ``text``.

    Entities are replaced with a placeholder such as ``[EMAIL]``; terms are generalised or removed.
    Overlapping spans each emit their replacement. Texts without spans, including nulls, are
    unchanged.
    """
    annotated = _with_spans(documents, policy)
    # Slice a character array because the cost does not grow with the offset into a long text.
    characters = F.when(F.isnotnull("spans"), F.split("row.text", ""))
    redacted_text = F.expr("""
        array_join(transform(spans, span -> array_join(
            slice(characters, span.covered + 1, greatest(span.start - span.covered, 0)), ''
        ) || span.replacement), '') || substr(row.text, array_max(spans.end) + 1)""")
    row = F.col("row").withField("text", F.coalesce(redacted_text, "row.text"))
    return (
        computed_once(annotated, "characters", characters)
        .select(row.alias("row"))
        .select("row.*")
    )


def find_revealing_terms(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each revealing ``term`` with its maximum ``disclosure`` and its ``replacement``."""
    texts = _select_keyed_texts(documents)
    return _compute_revealing_terms(texts, _find_entity_mentions(texts, policy), policy)


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(row_key("doc_id", "text"), "text")


def _with_spans(documents: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return each ``row`` with its ``spans``, or null if it has none.

    A span's ``covered`` field is the maximum end offset of the preceding spans.
    """
    texts = _select_keyed_texts(documents)
    mentions = _find_entity_mentions(texts, policy)
    term_spans = _find_term_spans(
        texts,
        LookupTable(
            _compute_revealing_terms(texts, mentions, policy).drop("disclosure")
        ),
    )
    entity_spans = mentions.withColumn(
        "replacement", F.format_string("[%s]", F.upper("kind"))
    )
    spans = term_spans.union(entity_spans.select(term_spans.columns))
    span_window = Window.partitionBy("key").orderBy("start", "rank")
    covered = coalesce_zero(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    span = F.struct("start", "rank", "end", "kind", "replacement", "covered")
    spans_by_key = LookupTable(
        spans.withColumn(
            "rank", F.array_position(F.lit(list(SPAN_KINDS)), F.col("kind"))
        )
        .withColumn("covered", covered)
        .filter("kind != 'term' OR end > covered")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    return wrap_rows_in_struct(documents, row_key("doc_id", "text")).join(
        spans_by_key.hinted, "key", "left"
    )


def _find_entity_mentions(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the entity mentions in each distinct row, with their context and the row's ``copies``."""
    excerpt_length = policy.context + 1

    def extract_segments(kind: str) -> Column:
        segments = F.transform(
            _pieces(PATTERNS[kind]),
            lambda segment: F.struct(
                F.lit(kind).alias("kind"),
                F.length(segment["gap"]).alias("skipped"),
                segment["value"].alias("value"),
                F.left(segment["gap"], F.lit(excerpt_length)).alias("head"),
                F.right(segment["gap"], F.lit(excerpt_length)).alias("tail"),
            ),
        )
        return F.when(F.col("text").rlike(PATTERNS[kind]), segments).otherwise(
            F.array()
        )

    def trim_partial_term(excerpt: Column, partial_term_pattern: str) -> Column:
        trimmed = F.regexp_replace(excerpt, partial_term_pattern, "")
        return F.when(F.length(excerpt) == excerpt_length, trimmed).otherwise(excerpt)

    segments = (
        texts.filter(F.col("text").rlike("[0-9@]"))
        .select("key", F.concat(*map(extract_segments, PATTERNS)).alias("pieces"))
        .groupBy("key")
        .agg(F.first("pieces").alias("pieces"), F.count("*").alias("copies"))
        .select("key", "copies", F.posexplode("pieces").alias("place", "piece"))
        .select("key", "copies", "place", "piece.*")
    )
    left_context = trim_partial_term(F.col("tail"), r"\A\p{L}+")
    right_context = trim_partial_term(
        F.lead("head").over(_match_order_window()), r"(?<!\p{L})\p{L}++\z"
    )
    mentions = _add_match_offsets(segments).withColumn(
        "context", F.concat_ws(" ", left_context, right_context)
    )
    columns = [
        "key",
        "copies",
        "kind",
        "start",
        "end",
        "context",
        _entity_key().alias("entity"),
    ]
    return materialize_to_parquet(
        mentions.filter(_is_valid_entity()).select(columns), "mentions"
    )


def _compute_revealing_terms(
    texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    def add_generalisations(terms: DataFrame) -> DataFrame:
        variants = F.array_distinct(F.array("term", policy.generalise(F.col("term"))))
        return terms.withColumn("term", F.explode(F.array_compact(variants)))

    cased_counts = (
        texts.select(F.explode(_extract_terms("text")).alias("term"))
        .groupBy("term")
        .count()
    )
    term_counts = materialize_to_parquet(
        cased_counts.withColumn("term", F.lower("term")), "terms"
    )
    total_terms = term_counts.agg(F.sum("count")).first()[0] or 1
    occurrences = (
        add_generalisations(term_counts)
        .groupBy("term")
        .agg(F.sum("count").alias("occurrences"))
    )

    distinct_mentions = mentions.select("key", "copies", "entity", "context").distinct()
    contexts = distinct_mentions.groupBy("entity", "context").agg(
        F.sum("copies").alias("copies"), F.min("key.content").alias("witness")
    )
    context_terms = contexts.withColumn(
        "term", F.explode(F.transform(_extract_terms("context"), F.lower))
    )
    entity_totals = context_terms.groupBy("entity").agg(
        F.sum("copies").alias("near_entity")
    )
    cooccurrences = (
        add_generalisations(context_terms)
        .groupBy("entity", "witness", "term")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("entity", "term")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
    )
    cooccurrences = materialize_to_parquet(cooccurrences, "neighbours")
    candidate_counts = occurrences.join(
        LookupTable(cooccurrences.select("term").distinct()).hinted, "term"
    )
    information_content = -F.log(F.col("near_entity") / total_terms)
    pmi = (
        F.log(F.least(F.col("together") / F.col("occurrences"), F.lit(1)))
        + information_content
    )
    revealing_terms = LookupTable(
        join_lookup(
            join_lookup(cooccurrences, entity_totals, ["entity"]),
            candidate_counts,
            ["term"],
        )
        .filter(
            (F.col("texts") >= policy.min_texts)
            | (F.col("together") >= F.col("occurrences"))
        )
        .groupBy("term")
        .agg(F.max(F.try_divide(pmi, information_content)).alias("disclosure"))
        .filter(F.col("disclosure") >= policy.threshold)
    )
    generalised = revealing_terms.frame.select(
        F.struct("*").alias("own"), policy.generalise(F.col("term")).alias("term")
    )
    safe_replacement = F.when(F.isnull("disclosure"), F.col("term"))
    return revealing_terms.join(generalised, ["term"], "left").select(
        "own.*", F.coalesce(safe_replacement, F.lit("")).alias("replacement")
    )


def _find_term_spans(texts: DataFrame, revealing_terms: LookupTable) -> DataFrame:
    """Return the spans of revealing terms, computing offsets only for texts that contain one."""
    if not revealing_terms.measured["rows"]:
        texts = texts.limit(0)
    words = texts.select("key", F.explode(_extract_terms("text")).alias("term"))
    matched_words = _join_revealing_terms(
        words.withColumn("term", F.lower("term")), revealing_terms
    )
    segments = (
        texts.join(LookupTable(matched_words.select("key").distinct()).hinted, "key")
        .dropDuplicates(["key"])
        .select("key", F.posexplode(_pieces(_TERM_PATTERN)).alias("place", "piece"))
        .select("key", "place", "piece.value", F.length("piece.gap").alias("skipped"))
    )
    word_spans = _add_match_offsets(segments.withColumn("kind", F.lit("term")))
    spans = _join_revealing_terms(
        word_spans.withColumn("term", F.lower("value")), revealing_terms
    )
    return spans.select("key", "kind", "start", "end", "replacement")


def _join_revealing_terms(words: DataFrame, revealing_terms: LookupTable) -> DataFrame:
    """Join words to the revealing terms, prefiltering them if the join requires a shuffle."""
    if not revealing_terms.is_small:
        words = prefilter_by_keys(words, revealing_terms.frame, ["term"])
    return revealing_terms.join(words, ["term"])


def _extract_terms(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)


def _pieces(pattern: str) -> Column:
    """Split the text into pairs of a ``gap`` and the following match; the last ``value`` is null."""
    matches = F.regexp_extract_all("text", F.lit(pattern), 0)
    return F.arrays_zip(F.split("text", pattern).alias("gap"), matches.alias("value"))


def _match_order_window():
    return Window.partitionBy("key", "kind").orderBy("place")


def _add_match_offsets(segments: DataFrame) -> DataFrame:
    """Derive offsets from cumulative gap and match lengths, as Spark returns no match positions."""
    end = (
        F.sum(F.col("skipped") + F.length("value"))
        .over(_match_order_window())
        .cast("int")
    )
    return segments.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("value")
    )


def _extract_digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _entity_key() -> Column:
    """Hash the normalised value, so formatting variants share a key that contains no plaintext."""
    is_number = F.col("kind").isin("card", "phone")
    return F.xxhash64(
        "kind", F.when(is_number, _extract_digits()).otherwise(F.lower("value"))
    )


def _is_valid_entity() -> Column:
    kind, digits = F.col("kind"), _extract_digits()
    # Luhn checksum: double every second digit from the right and sum the digits of the result.
    luhn_digits = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d).otherwise(
            F.translate(d, "0123456789", "0246813579")
        ),
    )
    passes_luhn = (
        F.aggregate(luhn_digits, F.lit(0), lambda acc, d: acc + d.cast("int")) % 10 == 0
    )
    has_valid_octets = F.forall(
        F.split("value", r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        F.when(kind == "ip", has_valid_octets)
        .when(kind == "card", F.when(F.length(digits).between(12, 19), passes_luhn))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(F.isnotnull("value"))
    )
