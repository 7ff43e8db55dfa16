"""Tests for the stored Bloom filters of ANALYTIC files."""

from pyspark.sql import functions as F

from tests.support import car_path
from zonetally.functions import values
from zonetally.operators import sketches


def test_bloom_filters_match_spark_bitmaps_and_avoid_sort_aggregate(
    spark, snapshot, capsys
):
    snapshot.file("ANALYTIC", car_path(1), "".join(f"{i % 70},a\n" for i in range(100)))
    snapshot.file("ANALYTIC", car_path(2), "")
    lake = snapshot.lake(spark)
    filters_df = sketches.build_bloom_filters(lake)
    filters_df.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    hashes_df = lake.rows(lake.copies()).select(values.row_hash()["high"].alias("draw"))
    bits_df = hashes_df.select(
        F.explode(F.expr(sketches._BLOOM_POSITIONS_SQL)).alias("bit")
    )
    expected = bits_df.agg(F.bitmap_construct_agg("bit")).first()[0]
    actual = {row.path: row.bits for row in filters_df.collect()}
    assert actual == {car_path(1): expected, car_path(2): bytes(4096)}
