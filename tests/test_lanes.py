"""Test how the lines and rows of small and large files are partitioned."""

from pyspark.sql import functions as F

from tests.support import car_path
from zonetally.operators import skew
from zonetally.sources import snapshot as snapshots


def test_salts_only_large_groups_and_colocates_identical_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "LANE_ROWS", 10)
    df = spark.range(400).selectExpr(
        "if(id < 10, 'small', 'large') AS path", "id % 200 AS value"
    )
    salted_df = skew.repartition_salted(
        df, df.withColumn("records", F.lit(1)), ["path"], "value"
    )
    assert salted_df.rdd.getNumPartitions() == 10
    rows = salted_df.collect()
    assert len(rows) == 400 and len(set(rows)) == 210
    assert {row.lane for row in rows if row.path == "small"} == {None}
    assert len({row.lane for row in rows if row.path == "large"}) > 30


def test_large_lines_table_is_read_in_bounded_splits(spark, snapshot, monkeypatch):
    snapshot.file("RAW", car_path(), "".join(f"{number}\n" for number in range(2000)))
    data_dir = snapshot.write()
    file_size = (snapshot.folder / "zone_lines.parquet").stat().st_size
    monkeypatch.setattr(snapshots, "SPLIT_BYTES", file_size // 10)
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.files.openCostInBytes", 1)
    original_conf = caller_session.conf.getAll
    lines_df = snapshots.read_zones(caller_session, data_dir).lines
    assert lines_df.rdd.getNumPartitions() >= 10 and lines_df.count() == 2000
    assert (
        lines_df.sparkSession is caller_session
        and caller_session.conf.getAll == original_conf
    )
