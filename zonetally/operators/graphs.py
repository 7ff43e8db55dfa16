"""Root finding and connected components in a logarithmic number of iterations."""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions.columns import coalesce_zero
from zonetally.operators.skew import LookupTable
from zonetally.workspace import checkpoint_with_metrics, materialize_to_parquet

# Once the graph has at most this many edges, a single task finishes the contraction.
LAST_PASS_EDGES = 100_000

_PASSES_PER_STATS_RESET = 6


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given acyclic edges, one ``parent`` per ``node``.

    Uses pointer doubling: each iteration replaces a node's pointer with its target's pointer.
    """
    is_active = F.col("moving")
    pointers_df = edges_df.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).alias("depth"),
        F.lit(True).alias("moving"),
    )
    for iteration in count(1):
        pointer_lookup = LookupTable(
            pointers_df.select(
                F.col("node").alias("root"), F.struct("*").alias("next")
            ),
            moving=F.count_if("next.moving"),
        )
        pointers_df = pointer_lookup.frame.select("next.*")
        if not pointer_lookup.measured["moving"]:
            return pointers_df.drop("moving")
        advanced_df = pointer_lookup.join(
            pointers_df.filter(is_active), ["root"], "left"
        ).select(
            "node",
            F.coalesce("next.root", "root").alias("root"),
            (F.col("depth") + coalesce_zero("next.depth")).alias("depth"),
            F.coalesce("next.moving", F.lit(False)).alias("moving"),
        )
        # Rebalancing keeps the number of partitions from growing with every union.
        pointers_df = (
            pointers_df.filter(~is_active).union(advanced_df).hint("rebalance", "node")
        )
        pointers_df = _reset_size_estimate(pointers_df, iteration)


def connected_components(
    nodes: DataFrame, edges: DataFrame, stars: bool = False
) -> DataFrame:
    """Label ``nodes`` with their connected ``component``, given ``edges`` (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each iteration merges every node into the neighbour ranked first by a newly
    seeded hash, which shrinks any graph by a constant factor and never adds an edge.

    Set ``stars`` if the graph consists of stars centred on their smallest nodes. The first
    iteration then ranks by node id, which contracts every star at once.
    """
    a, b = F.col("a"), F.col("b")
    labelled_df = nodes.withColumn("component", F.col("node"))
    for iteration in count(1):
        canonical_edges = edges.filter(a != b).select(
            F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
        )
        edges, metrics = checkpoint_with_metrics(
            canonical_edges.distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            return labelled_df
        if metrics["edges"] <= LAST_PASS_EDGES:
            roots_df = (
                edges.coalesce(1)
                .mapInArrow(_union_find, edges.schema)
                .toDF("old", "new")
            )
            return remap_values(labelled_df, "component", LookupTable(roots_df))
        ranks = [
            node if stars and iteration == 1 else F.xxhash64(F.lit(iteration), node)
            for node in (a, b)
        ]
        ranked_nodes = [
            F.struct(r.alias("rank"), node.alias("node"))
            for r, node in zip(ranks, (a, b))
        ]
        mapping = LookupTable(
            edges.select(
                F.explode(F.array(a, b)).alias("old"),
                F.least(*ranked_nodes).alias("first"),
            )
            .groupBy("old")
            .agg(F.min("first")["node"].alias("new"))
        )
        edges = _reset_size_estimate(
            remap_values(remap_values(edges, "a", mapping), "b", mapping), iteration
        )
        labelled_df = remap_values(labelled_df, "component", mapping)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its component using union-find."""
    edges = pa.Table.from_batches(list(batches))
    parents = {}

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parent
        return node

    for endpoints in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        smaller, larger = sorted(map(find_root, endpoints))
        parents[larger] = smaller
    yield pa.record_batch(
        [list(parents), list(map(find_root, parents))], schema=edges.schema
    )


def remap_values(frame: DataFrame, column: str, mapping: LookupTable) -> DataFrame:
    """Replace values in ``column`` using an ``old`` to ``new`` mapping, keeping unmapped ones."""
    joined_df = mapping.join(frame.withColumnRenamed(column, "old"), ["old"], "left")
    return joined_df.withColumn(column, F.coalesce("new", "old")).drop("old", "new")


def _reset_size_estimate(frame: DataFrame, iteration: int) -> DataFrame:
    """Periodically materialize ``frame`` to Parquet to reset Catalyst's size estimate.

    A checkpoint preserves the estimate and every self-join squares it. After about twenty
    iterations, computing the estimate alone would take hours.
    """
    return (
        frame
        if iteration % _PASSES_PER_STATS_RESET
        else materialize_to_parquet(frame, "graph")
    )
