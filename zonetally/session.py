"""Build a Spark session with default settings tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With per-session class loaders, compiling generated code makes a remote call for every
    # class name lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # These jobs generate more classes than the default codegen cache holds, and reuse most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Job results do not depend on ``DEFAULT_SETTINGS``."""
    builder = SparkSession.builder.appName("zonetally").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
