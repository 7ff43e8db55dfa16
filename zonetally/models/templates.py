"""Extract recurring message templates from error files to propose new failure markers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.functions import failures
from zonetally.functions.failures import FAILURE_MARKERS
from zonetally.operators.skew import join_lookup
from zonetally.workspace import checkpoint

MIN_OCCURRENCES = 2
# Error files do not mark where the data cells end, but messages always follow them. A phrase
# counts as a message if at least this share of its occurrences are in a record's last cell.
MIN_CLOSING_SHARE = 0.3

_PLACEHOLDER_REGEX = "<[a-z]+>"
_TWO_WORDS_REGEX = r"\p{L}[\s_]+\p{L}"


def extract_message_templates(
    records: DataFrame, markers: Sequence[str] = FAILURE_MARKERS
) -> DataFrame:
    """Mask the variable parts of recurring messages and classify the resulting templates.

    ``status`` is ``known`` if the error report counts the message, ``misspelled`` if it contains
    a spelling variant of a known marker, and ``new`` otherwise. ``marker`` is the known marker or,
    for a new message, a proposed one: its constant phrase that matches the most new messages.
    """
    clause = F.col("clause")
    template = F.col("template")
    is_last_cell = F.col("position") == F.col("width") - 1
    templates = checkpoint(
        records.withColumn("width", F.size("cells"))
        .select(
            "path", "zone", "width", F.posexplode("cells").alias("position", "cell")
        )
        .filter(F.col("cell").rlike(_TWO_WORDS_REGEX))
        .withColumn("clause", F.explode(F.split("cell", r"\s*;\s*")))
        .groupBy(_mask_variables(clause).alias("template"))
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("path", "zone").alias("files"),
            F.count_if(is_last_cell).alias("closing"),
            F.min(clause).alias("example"),
        )
        .filter(F.col("closing") >= MIN_OCCURRENCES)
        .filter(F.col("closing") >= F.col("occurrences") * MIN_CLOSING_SHARE)
    )
    known_marker = F.get(failures.find_markers_in_cell(template, markers), 0)
    fuzzy_matches = F.filter(
        F.lit(list(markers)),
        lambda marker: failures.folded(template).contains(failures.folded(marker)),
    )
    fuzzy_marker = F.get(fuzzy_matches, 0)
    status = F.when(known_marker.isNotNull(), "known").when(
        fuzzy_marker.isNotNull(), "misspelled"
    )
    return templates.join(
        _propose_markers(templates.filter(fuzzy_marker.isNull())), "template", "left"
    ).select(
        "template",
        "occurrences",
        "files",
        status.otherwise("new").alias("status"),
        F.coalesce(known_marker, fuzzy_marker, "proposal").alias("marker"),
        "example",
    )


def _mask_variables(clause: Column) -> Column:
    quotes_masked = F.regexp_replace(clause, r'"[^"]*"', "<text>")
    return F.regexp_replace(quotes_masked, r"\b[\w.-]*?\d[\w.-]*+", "<number>")


def _propose_markers(templates: DataFrame) -> DataFrame:
    constant_parts = F.split(
        "template", rf"[\s:,]*(?:{_PLACEHOLDER_REGEX}|[:,\n])[\s:,]*"
    )
    phrases = templates.withColumn(
        "phrase", F.explode(F.array_distinct(constant_parts))
    )
    phrases = phrases.filter(F.col("phrase").rlike(_TWO_WORDS_REGEX))
    phrase_counts = phrases.groupBy("phrase").agg(F.sum("occurrences").alias("reach"))
    best_phrase = F.max(F.struct("reach", F.length("phrase"), "phrase"))["phrase"]
    return (
        join_lookup(phrases, phrase_counts, ["phrase"])
        .groupBy("template")
        .agg(best_phrase.alias("proposal"))
    )
