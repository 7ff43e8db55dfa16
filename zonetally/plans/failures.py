"""Plans that analyze the validation failures recorded in error files."""

from pyspark.sql import DataFrame, SparkSession

from zonetally.models import templates
from zonetally.operators import rejects
from zonetally.sources.snapshot import read_rejects


def csv_scan_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the error files of both zones as records with variable-length cell arrays."""
    return _read_reject_records(spark, data_dir).select(
        "path", "zone", "dataset", "record_no", "cells"
    )


def reject_marker_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell that contains a failure marker, as a drill-down of the error report."""
    return rejects.find_marker_cells(_read_reject_records(spark, data_dir))


def error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each failure type over time, per dataset and zone."""
    return rejects.compute_error_trend(_read_reject_records(spark, data_dir))


def marker_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checks that tend to fail together in the same record."""
    return rejects.compute_marker_cooccurrence(_read_reject_records(spark, data_dir))


def uncounted_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected records that the error report omits because their message is unrecognized."""
    return rejects.find_uncounted_failures(_read_reject_records(spark, data_dir))


def most_rejected_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vehicles in each feed that fail validation most often."""
    return rejects.rank_rejected_vehicles(_read_reject_records(spark, data_dir))


def failure_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring message templates and suggest markers for those not yet counted."""
    return templates.extract_message_templates(_read_reject_records(spark, data_dir))


def _read_reject_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects.read_reject_records(read_rejects(spark, data_dir))
