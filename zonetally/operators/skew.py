"""Joins, running totals and percentiles that stay exact and parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetally.functions.columns import coalesce_zero
from zonetally.workspace import checkpoint, checkpoint_with_metrics

BROADCAST_BYTES = 16 << 20
# Approximate maximum number of rows of one key that any operator here keeps together.
STRETCH_ROWS = 4096
# A join salts this many of its hottest keys, so no unsalted key holds more than about
# 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 4096
MAX_SALTS = 65536
# Maximum 64-bit words in a broadcast Bloom filter. Ten million keys give 1% false positives.
MAX_BLOOM_WORDS = 1 << 21
# Larger groups are split into salt buckets of about this many rows; each task takes a few buckets.
LANE_ROWS = 1 << 16
BUCKETS_PER_TASK = 4


def range_bucket(column: Column | str = "record_no") -> Column:
    """Bucket distinct integers into ordered ranges of at most ``STRETCH_ROWS`` values."""
    return F.shiftright(column, STRETCH_ROWS.bit_length() - 1)


def spread(df: DataFrame, *partition_cols: str, tasks: int = 0) -> DataFrame:
    """Repartition small but compute-heavy rows into ``tasks`` partitions, at least one per core.

    Otherwise adaptive query execution coalesces them by size into a single task.
    """
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, tasks), *partition_cols
    )


def repartition_for_write(
    records: DataFrame, *partition_by: str, num_buckets: int = 64
) -> DataFrame:
    """Rebalance for a partitioned write: one task for a small partition, many for a large one.

    A long file's record ranges go to different buckets, and Spark splits any oversized bucket.
    """
    bucketed_df = records.withColumn("lane", range_bucket() % num_buckets)
    return bucketed_df.hint("rebalance", *partition_by, "lane").drop("lane")


class LookupTable:
    """A checkpointed DataFrame with one or a few rows per key, for joining to skewed facts.

    ``measured`` holds its ``rows`` and ``bytes`` metrics, plus any extra aggregates requested.
    """

    def __init__(self, frame: DataFrame, **metrics: Column):
        row_bytes = F.octet_length(F.struct(*frame.columns).cast("string")) + 8 * len(
            frame.columns
        )
        self.frame, self.measured = checkpoint_with_metrics(
            frame, rows=F.count("*"), bytes=coalesce_zero(F.sum(row_bytes)), **metrics
        )

    @property
    def is_small(self) -> bool:
        return self.measured["bytes"] <= BROADCAST_BYTES

    @property
    def hinted(self) -> DataFrame:
        """The table with a hint for an unskewed join: broadcast if small, otherwise sort-merge."""
        return self.frame.hint("broadcast" if self.is_small else "merge")

    def join(
        self, facts_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Broadcast the table if it is small, otherwise shuffle both sides with hot keys salted.

        The facts are sampled to find the hot keys and how many salts each needs. Sampling affects
        only the partitioning, never the join result. Row IDs are stable after a checkpoint, so a
        retried task assigns the same salts.
        """
        if self.is_small:
            return facts_df.join(self.hinted, list(on), how)
        facts_df = checkpoint(facts_df)
        sample_df = facts_df.sample(1 / STRETCH_ROWS, seed=0)
        salt_counts_df = sample_df.groupBy(*on).agg(F.count("*").alias("salts"))
        return self._salted_join(
            facts_df, F.monotonically_increasing_id(), salt_counts_df, on, how
        )

    def join_counted(
        self, facts_df: DataFrame, on: Sequence[str], count: str, salt_by: str
    ) -> DataFrame:
        """Inner ``join`` using the table's ``count`` column as the number of fact rows per key.

        The facts are not checkpointed or sampled; hot keys are salted by a hash of ``salt_by``.
        """
        if self.is_small:
            return facts_df.join(self.hinted, list(on))
        hot_keys_df = self.frame.filter(F.col(count) > STRETCH_ROWS)
        salt_counts_df = hot_keys_df.select(
            *on, F.ceil(F.col(count) / STRETCH_ROWS).alias("salts")
        )
        return self._salted_join(
            facts_df, F.xxhash64(salt_by), salt_counts_df, on, "inner"
        )

    def _salted_join(
        self,
        facts_df: DataFrame,
        salt_source: Column,
        salt_counts_df: DataFrame,
        on: Sequence[str],
        how: str,
    ) -> DataFrame:
        hot_keys_df = F.broadcast(
            checkpoint(salt_counts_df.orderBy(F.desc("salts")).limit(MAX_SALTED_KEYS))
        )
        num_salts = F.least(F.coalesce("salts", F.lit(1)), F.lit(MAX_SALTS))

        def add_salt(frame: DataFrame, salt: Column) -> DataFrame:
            return (
                frame.join(hot_keys_df, list(on), "left")
                .withColumn("salt", salt)
                .drop("salts")
            )

        salted_facts_df = add_salt(
            facts_df.withColumn("salt", salt_source), F.pmod("salt", num_salts)
        )
        replicated_df = add_salt(
            self.frame, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_facts_df.join(
            replicated_df.hint("merge"), [*on, "salt"], how
        ).drop("salt")


def join_lookup(
    facts_df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed facts to a lookup ``table`` with one or a few rows per key."""
    return LookupTable(table).join(facts_df, on, how)


def repartition_salted(
    rows: DataFrame, sizes_df: DataFrame, group_cols: Sequence[str], salt_by: str
) -> DataFrame:
    """Shuffle once for all aggregates and windows whose keys include ``group_cols`` and ``lane``.

    The ``records`` in ``sizes_df`` sum to each group's row count. A small group is not split and
    has a null ``lane`` (salt bucket); its rows stay adjacent in the shuffle and compress well. A
    large group is split by a hash of ``salt_by``. The number of tasks scales with the row count.
    """
    tasks = sizes_df.agg(coalesce_zero(F.sum("records"))).first()[0] // (
        LANE_ROWS * BUCKETS_PER_TASK
    )
    bucket_counts_df = sizes_df.groupBy(*group_cols).agg(
        F.ceil(F.sum("records") / LANE_ROWS).alias("lanes")
    )
    joined_df = join_lookup(
        rows, bucket_counts_df.filter("lanes > 1"), group_cols, "left"
    )
    salted_df = joined_df.withColumn("lane", F.pmod(F.xxhash64(salt_by), "lanes")).drop(
        "lanes"
    )
    return spread(salted_df, *group_cols, "lane", tasks=tasks)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the ``rows`` whose key is in ``keys_df``, plus rare false positives, without shuffling them.

    The broadcast Bloom filter has at most ``MAX_BLOOM_WORDS`` rows, regardless of the key count.
    """
    hash_sql = f"xxhash64({', '.join(on)}) AS bloom_hash"
    word_sql = f"pmod(shiftright(bloom_hash, 24), {MAX_BLOOM_WORDS})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(bloom_hash >> {6 * i} & 63))" for i in range(4)
    )
    hashes_by_word = keys_df.selectExpr(hash_sql).groupBy(
        F.expr(f"{word_sql} AS bloom_word")
    )
    bloom_df = F.broadcast(
        hashes_by_word.agg(F.expr(f"bit_or({mask_sql}) AS bloom_bits"))
    )
    might_contain = F.expr(
        f"{word_sql} = bloom_word AND (({mask_sql}) & ~bloom_bits) = 0"
    )
    return (
        rows.selectExpr("*", hash_sql)
        .join(bloom_df, might_contain, "semi")
        .drop("bloom_hash")
    )


def top_n_per_group(
    frame: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int = 1,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``place``.

    Spark pushes a small row-number limit down to each map task before the shuffle, so a hot
    group reaches its reducer with at most ``limit`` rows per map task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return frame.withColumn("place", row_number).filter(F.col("place") <= limit)


def with_running_totals(
    frame: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_so_far`` (including the current row) and ``<amount>_total`` per group.

    A plain window would sort each group in one task. Instead, the rows are evenly range-partitioned,
    each partition sums its own rows, and the subtotals of the other partitions are added. A
    partition shares at most two groups with other partitions, which bounds the broadcast size.
    """
    partitioned_df = frame.repartitionByRange(*group_cols, *order_cols).withColumn(
        "slice", F.spark_partition_id()
    )
    checkpointed_df, metrics = checkpoint_with_metrics(
        partitioned_df, slices=coalesce_zero(F.max("slice")) + 1
    )
    # A struct works as a join key even when the group columns contain nulls or there are none.
    checkpointed_df = checkpointed_df.withColumn(
        "group", F.struct(F.lit(0), *group_cols)
    )
    group_window = Window.partitionBy("group")
    preceding_partitions = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = (
        checkpointed_df.groupBy("group", "slice")
        .agg(*[F.sum(c).alias(c) for c in amount_cols])
        .select(
            "group",
            "slice",
            F.count("*").over(group_window).alias("slices"),
            F.struct(
                *[F.sum(c).over(preceding_partitions).alias(c) for c in amount_cols]
            ).alias("earlier"),
            F.struct(
                *[F.sum(c).over(group_window).alias(c) for c in amount_cols]
            ).alias("overall"),
        )
        .filter(F.col("slices") > 1)
    )
    local_window = Window.partitionBy("slice", *group_cols).orderBy(*order_cols)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    repartitioned_df = checkpointed_df.repartitionById(metrics["slices"], "slice")
    return repartitioned_df.join(
        F.broadcast(subtotals_df), ["group", "slice"], "left"
    ).select(
        *frame.columns,
        *[
            (F.sum(c).over(running_window) + coalesce_zero(f"earlier.{c}")).alias(
                f"{c}_so_far"
            )
            for c in amount_cols
        ],
        *[
            F.coalesce(f"overall.{c}", F.sum(c).over(total_window)).alias(f"{c}_total")
            for c in amount_cols
        ],
    )


def weighted_percentile(value_col: str, weight_col: str, percent: int) -> Column:
    """Aggregate ``with_running_totals`` output to the lowest value at ``percent``% cumulative weight."""
    meets_threshold = (
        F.col(f"{weight_col}_so_far") * 100 >= F.col(f"{weight_col}_total") * percent
    )
    return F.min(F.when(meets_threshold, F.col(value_col)))
