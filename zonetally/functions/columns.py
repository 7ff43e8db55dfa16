"""General helpers for building column expressions."""

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def column(name_or_column: Column | str) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return F.col(name_or_column) if isinstance(name_or_column, str) else name_or_column


def typed_literal(value: dict | list, data_type: str) -> Column:
    """Build a nested constant of the given type, which Catalyst constant-folds into a literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins with it are optimized away."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def computed_once(frame: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column that downstream filters and joins can use without recomputing it.

    Predicate pushdown inlines the expression of an ordinary derived column and moves the filter
    below its projection, even across joins. Catalyst does not do this for generator output.
    """
    return frame.withColumn(name, F.explode(F.array(expression)))


def coalesce_zero(count: Column | str) -> Column:
    """Replace a null count, such as one produced by an outer join, with 0."""
    return F.coalesce(column(count), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only; unlike ``lower``, leave non-ASCII letters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def concat_ordered(text_col: str, order_by: str, terminator: str = "") -> Column:
    """Concatenate a group's strings sorted by ``order_by``, ending each with ``terminator``.

    This aggregate collects the whole group into an array, so group size must be bounded.
    """
    sorted_texts_sql = (
        f"sort_array(collect_list(struct({order_by}, {text_col}))).{text_col}"
    )
    return F.expr(f"array_join({sorted_texts_sql}, '{terminator}') || '{terminator}'")
