"""Data quality checks that fail a job instead of letting it continue with bad data."""

from pyspark.sql import DataFrame

_MAX_EXAMPLES = 5


class CheckFailedError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``CheckFailedError`` with a few sample rows if ``violations`` is not empty."""
    if sample_rows := violations.take(_MAX_EXAMPLES):
        raise CheckFailedError(
            f"{message}, for example {[row.asDict() for row in sample_rows]}"
        )
