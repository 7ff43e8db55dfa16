"""Column expressions that parse cell text into nulls, numbers, integers and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonetally.functions.columns import column

INTEGER = "INTEGER"
NUMERIC = "NUMERIC"
DATE = "DATE"
STRING = "STRING"

# Numbers are exact to nine decimal places, so totals do not depend on summation order.
DECIMAL = "decimal(38,9)"

# The strings that pandas treats as missing values by default.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NULL_LITERALS = ", ".join(f"'{token}'" for token in NULL_TOKENS)
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
# Matches zero with any exponent, or an exponent small enough to underflow to zero. Casting
# fails on the former and is very slow on the latter.
_ZERO_OR_UNDERFLOW_PATTERN = r"\A *[+-]?[0.]+[eE]|[eE]-0*+\d{6}"


def parse_cell(cell_expr: str) -> Column:
    """Return the text of a cell, given as a SQL expression, or null if it is a null token."""
    return F.expr(f"if({cell_expr} IN ({_NULL_LITERALS}), NULL, {cell_expr})")


def parse_row(cells_expr: str, width_expr: str) -> Column:
    """Parse one value per table column by position, padding short records and truncating long ones."""
    padded = f"concat({cells_expr}, array_repeat('', {width_expr}))"
    resized = f"if(size({cells_expr}) = {width_expr}, {cells_expr}, slice({padded}, 1, {width_expr}))"
    return F.expr(
        f"transform({resized}, cell -> if(cell IN ({_NULL_LITERALS}), NULL, cell))"
    )


def row_key(row_values: str, key_mask: str) -> Column:
    """Concatenate the values selected by ``key_mask`` with ``|``, treating nulls as empty strings."""
    return F.expr(
        f"array_join(filter({row_values}, (value, place) -> {key_mask}[place]), '|', '')"
    )


def row_hash(row_values: str = "row_values") -> Column:
    """Compute a 128-bit row hash. The delimiter byte (0xFF) never occurs in UTF-8 text."""
    joined = f"array_join({row_values}, string(x'ff'), '')"
    return F.expr(f"struct(xxhash64({joined}) AS high, xxhash64(1, {joined}) AS low)")


def is_number(value: Column | str) -> Column:
    return column(value).rlike(_NUMBER_PATTERN)


def try_cast_decimal(value: Column | str) -> Column:
    """Cast to a decimal; null if the value is not numeric or has over 29 integer digits."""
    return F.when(is_number(value), _to_decimal(column(value)))


def number(value: Column | str) -> Column:
    """Cast to a decimal; null if the value is not numeric. An overflow fails the job."""
    overflow_error = F.raise_error(
        F.concat(F.lit("Number has over 29 whole digits: "), value)
    )
    return F.when(
        is_number(value), F.coalesce(_to_decimal(column(value)), overflow_error)
    )


def integer(value: Column | str) -> Column:
    """Cast to a 64-bit integer if the value has no decimal point or exponent, else null."""
    return F.when(
        column(value).rlike(_INTEGER_PATTERN), column(value).try_cast("bigint")
    )


def try_cast_bigint(value: Column | str) -> Column:
    """Cast a whole number in any notation (``12.0``, ``1e3``) to a 64-bit integer, else null."""
    amount = try_cast_decimal(value)
    return F.when(amount % 1 == 0, amount.try_cast("bigint"))


def date(value: Column | str) -> Column:
    """Cast to a date if the value is a valid date in strict ``yyyy-MM-dd`` format, else null."""
    return F.when(column(value).rlike(_DATE_PATTERN), column(value).try_cast("date"))


def try_cast_to_type(value: Column | str, data_type: str) -> Column:
    """Cast to a catalog type; null if the value does not conform to it."""
    converters = {INTEGER: integer, NUMERIC: number, DATE: date}
    return converters.get(data_type, column)(value)


def conforms_to_type(value: Column | str, data_type: Column) -> Column:
    """Check whether a non-null value conforms to a catalog type. Unchecked types always pass."""
    return (
        F.when(data_type == INTEGER, integer(value).isNotNull())
        .when(data_type == NUMERIC, is_number(value))
        .when(data_type == DATE, date(value).isNotNull())
        .otherwise(True)
    )


def total(amount: Column | str) -> Column:
    """Aggregate to an exact sum as a plain string (``-0.5``, ``1200``); ``0`` if there are no numbers."""
    return F.when(F.count(amount) == 0, "0").otherwise(
        format_decimal_sum(F.try_sum(amount))
    )


def format_decimal_sum(decimal_sum: Column) -> Column:
    """Format a decimal sum as a plain string. A null sum indicates overflow and fails the job."""
    decimal_sum = F.coalesce(
        decimal_sum, F.raise_error("Total has over 29 whole digits")
    )
    return F.regexp_replace(decimal_sum.try_cast("string"), r"\.?0+\z", "")


def _to_decimal(text: Column) -> Column:
    rounds_to_zero = (text.contains("e") | text.contains("E")) & text.rlike(
        _ZERO_OR_UNDERFLOW_PATTERN
    )
    return F.when(rounds_to_zero, "0").otherwise(text).try_cast(DECIMAL)
