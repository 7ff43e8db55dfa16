"""Find near-duplicate RAW files, regardless of filename or market.

Each file is reduced to fixed-size signatures, and files with identical content are deduplicated.
MinHash LSH banding (Broder, 1997) then generates a small set of candidate pairs, and bottom-k
samples of their record hashes estimate the Jaccard similarity, which is exact for small files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions import csv
from zonetally.lake import filter_data_files
from zonetally.operators.scan import scan_files
from zonetally.operators.skew import top_n_per_group, join_lookup, spread
from zonetally.workspace import checkpoint
from zonetally.zones import RAW, Zones, in_zone

# Pairs with similarity 0.8 collide in some band with 99.9% probability; at 0.1, almost never.
NUM_BANDS = 18
HASHES_PER_BAND = 5
# The estimate has a standard error of at most 0.022.
SAMPLE_SIZE = 512
# Approximate number of group members per tile; pairs are generated one tile pair at a time.
TILE_SIZE = 64


def find_similar_files(zones: Zones, threshold: float = 0.7) -> DataFrame:
    """Return similar pairs of RAW data files (``path_a`` < ``path_b``) with their ``similarity``."""
    signatures_df = checkpoint(_compute_signatures(zones))
    contents_df = top_n_per_group(signatures_df, ["content"], ["path"])
    identical_df = contents_df.select(
        F.col("content").alias("a"),
        F.col("content").alias("b"),
        F.lit(1.0).alias("similarity"),
    )
    similar_df = _estimate_similarity(
        _find_candidate_pairs(contents_df), contents_df
    ).filter(F.col("similarity") >= threshold)
    tiles_df = _split_into_tiles(
        signatures_df.select(
            F.col("content").alias("group"), F.col("path").alias("member")
        )
    )
    return _expand_member_pairs(identical_df.union(similar_df), tiles_df).select(
        F.col("a").alias("path_a"), F.col("b").alias("path_b"), "similarity"
    )


def _compute_signatures(zones: Zones) -> DataFrame:
    """Compute each file's ``content`` hash, LSH ``bands`` and bottom-k ``sample`` of record hashes."""
    records_df = scan_files(
        zones, filter_data_files(zones.objects).filter(in_zone(RAW))
    ).records()
    hashes_df = checkpoint(
        records_df.select(
            "path", F.xxhash64(csv.format_record("cells")).alias("hash")
        ).distinct()
    )
    minhash_exprs = [
        f"min(xxhash64(hash, {seed}))" for seed in range(NUM_BANDS * HASHES_PER_BAND)
    ]
    bands = [
        F.expr(f"xxhash64({', '.join(minhash_exprs[band::NUM_BANDS])})")
        for band in range(NUM_BANDS)
    ]
    signatures_df = hashes_df.groupBy("path").agg(
        F.bit_xor("hash").alias("content"), F.array(*bands).alias("bands")
    )
    bottom_k_df = top_n_per_group(hashes_df, ["path"], ["hash"], SAMPLE_SIZE)
    samples_df = bottom_k_df.groupBy("path").agg(F.collect_list("hash").alias("sample"))
    return signatures_df.join(samples_df.hint("merge"), "path")


def _find_candidate_pairs(contents_df: DataFrame) -> DataFrame:
    """Return the pairs of content hashes that share an LSH bucket.

    Similar contents collide in many bands, so buckets with the same members are deduplicated first.
    """
    members_df = contents_df.select(
        F.explode("bands").alias("group"), F.col("content").alias("member")
    )
    buckets_df = checkpoint(
        members_df.groupBy("group")
        .agg(
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("member")).alias("members")
        )
        .filter("size > 1")
        .groupBy("members")
        .agg(F.min("group").alias("group"))
    )
    tiles_df = _split_into_tiles(join_lookup(members_df, buckets_df, ["group"]))
    self_pairs_df = buckets_df.select(
        F.col("group").alias("a"), F.col("group").alias("b")
    )
    return _expand_member_pairs(self_pairs_df, tiles_df).distinct()


def _estimate_similarity(pairs_df: DataFrame, contents_df: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        samples_df = contents_df.select("content", "sample").toDF(
            side, f"sample_{side}"
        )
        pairs_df = join_lookup(pairs_df, samples_df, [side])
    union_sample = F.slice(
        F.array_sort(F.array_union("sample_a", "sample_b")), 1, SAMPLE_SIZE
    )
    intersection = F.array_intersect(
        "either", F.array_intersect("sample_a", "sample_b")
    )
    similarity = F.size(intersection) / F.size("either")
    return pairs_df.withColumn("either", union_sample).select(
        "a", "b", similarity.alias("similarity")
    )


def _split_into_tiles(members_df: DataFrame) -> DataFrame:
    """Hash-partition the ``members`` of each ``group`` into ``tiles`` of about ``TILE_SIZE``."""
    sizes_df = (
        members_df.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return checkpoint(
        join_lookup(members_df, sizes_df, ["group"], "left")
        .fillna({"size": 1})
        .withColumn("tiles", F.ceil(F.col("size") / TILE_SIZE))
        .groupBy(
            "group",
            "size",
            "tiles",
            F.pmod(F.xxhash64("member"), "tiles").alias("tile"),
        )
        .agg(F.collect_list("member").alias("members"))
    )


def _expand_member_pairs(group_pairs_df: DataFrame, tiles_df: DataFrame) -> DataFrame:
    """Expand groups ``a`` and ``b`` into all pairs of their members, with the smaller as ``a``.

    The unit of work is a pair of tiles, so a large group's pairs are generated by many tasks.
    """
    pairs_df = group_pairs_df.withColumn("within", F.col("a") == F.col("b"))
    tile_counts_df = tiles_df.select("group", "tiles").distinct()
    for side in ("a", "b"):
        joined_df = join_lookup(pairs_df, tile_counts_df.toDF(side, "tiles"), [side])
        tile_id = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        pairs_df = joined_df.withColumn(f"tile_{side}", tile_id).drop("tiles")
    pairs_df = spread(pairs_df, "a", "b", "tile_a", "tile_b")
    for side in ("a", "b"):
        join_keys = [side, f"tile_{side}"]
        members_df = tiles_df.select("group", "tile", "members").toDF(
            *join_keys, f"in_{side}"
        )
        pairs_df = join_lookup(pairs_df, members_df, join_keys)
    a, b = F.col("a"), F.col("b")
    return (
        pairs_df.withColumn("a", F.explode("in_a"))
        .withColumn("b", F.explode("in_b"))
        .filter(~F.col("within") | (a < b))
        .withColumns({"a": F.least(a, b), "b": F.greatest(a, b)})
        .select(*group_pairs_df.columns)
    )
