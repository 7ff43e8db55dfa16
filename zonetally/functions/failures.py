"""Failure markers: the messages that validation writes into the cells of rejected records."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonetally.functions.columns import ascii_lower

# The validator's failure messages, in the order of the error report's counters.
FAILURE_MARKERS = (
    "Failed null check",
    "Failed CapCode value",
    "Failed CapId value",
    "Failed year column value",
    "Failed plate column value",
    "Failed Volume check",
    "Failed unique check",
)
# A record rejected only for this reason is a duplicate of one that was correctly accepted.
DUPLICATE_MARKER = "Failed unique check"


def get_counter_name(marker: str) -> str:
    """Return the name of the report column that counts a marker, e.g. ``failed_null_check``."""
    return re.sub(r"\W+", "_", marker.lower())


def cells_with(marker: str) -> Column:
    """Count the ``cells`` of a ``record`` that contain the marker, at most once per cell."""
    may_contain_marker = F.col("record").contains(max(marker.split('"'), key=len))
    match_count = F.size(F.filter("cells", lambda cell: cell.contains(marker)))
    return F.when(may_contain_marker, match_count).otherwise(0)


def find_markers_in_cell(
    cell: Column, markers: Sequence[str] = FAILURE_MARKERS
) -> Column:
    """Return the markers found in a cell."""
    return F.filter(F.lit(list(markers)), lambda marker: cell.contains(marker))


def find_markers_in_record(
    cells: Column | str = "cells", markers: Sequence[str] = FAILURE_MARKERS
) -> Column:
    """Return the markers found in any cell of a record."""
    return F.filter(
        F.lit(list(markers)),
        lambda marker: F.exists(cells, lambda cell: cell.contains(marker)),
    )


def record_has_marker(
    cells: Column | str = "cells", markers: Sequence[str] = FAILURE_MARKERS
) -> Column:
    return F.size(find_markers_in_record(cells, markers)) > 0


def folded(text: Column) -> Column:
    """Normalize ASCII case, underscores and whitespace so that marker variants match."""
    return F.regexp_replace(ascii_lower(text), "[_ \t\n]+", " ")
