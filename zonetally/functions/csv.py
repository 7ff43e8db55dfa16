"""Column expressions for parsing and formatting CSV. Arguments are column names or SQL expressions.

A line feed ends a record, and a comma ends a cell, unless preceded by an odd number of quotes.
Because only quote parity matters, each block of lines can be summarized independently of the
preceding blocks, so multiple tasks can read one file in parallel.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Possessive quantifiers avoid backtracking and stack growth during matching.
_RECORD_PATTERN = r'[ \t]*+(?:[^"\n]++|"[^"]*+"?)++'
_CELL_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'


def is_blank(line: str) -> Column:
    """Return whether the line is empty or contains only spaces and tabs."""
    return F.expr(rf"trim(LEADING ' \t' FROM {line}) = ''")


def has_odd_quote_count(text: str) -> Column:
    """Return whether the text contains an odd number of quotes."""
    return F.expr(f"""
        contains({text}, '"')
        AND (octet_length({text}) - octet_length(replace({text}, '"'))) % 2 = 1
    """)


def propagate_quote_state(block_window: WindowSpec) -> dict[str, Column]:
    """Compute ``open_before`` and the ``started`` record count over ordered block summaries.

    If a block begins inside an open quote, the quote state of all its lines is inverted, so
    records start on exactly those non-blank lines where they otherwise would not.
    """
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.count_if("flips").over(preceding_blocks) % 2 == 1
    records_started = F.when(open_before, F.expr("filled - starts")).otherwise(
        F.col("starts")
    )
    return {"open_before": open_before, "started": records_started}


def records(text: str) -> Column:
    """Split text into non-blank records. The text must begin outside quotes."""
    return F.expr(f"regexp_extract_all({text}, r'{_RECORD_PATTERN}', 0)")


def parse_cells(record: str) -> Column:
    """Split a record into any number of cells and unquote them, without trimming whitespace."""
    return F.expr(f"""
        CASE WHEN contains({record}, '"') THEN transform(
            regexp_extract_all(',' || {record}, r'{_CELL_PATTERN}', 1),
            cell -> if(cell LIKE '"%"', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)
        ) ELSE split({record}, ',') END
    """)


def format_record(cells: str) -> Column:
    """Serialize cells as a CSV record that round-trips, writing nulls as empty cells.

    A cell is quoted if it contains a special character, or if it is the only cell, since the
    record could otherwise be read as a blank line.
    """
    return F.expr(rf"""
        array_join(transform({cells}, cell -> if(
            contains(cell, ',') OR contains(cell, '"') OR contains(cell, '\n')
                OR contains(cell, '\r') OR size({cells}) = 1,
            '"' || replace(coalesce(cell, ''), '"', '""') || '"',
            cell
        )), ',', '')
    """)
