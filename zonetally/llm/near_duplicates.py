"""Cluster near-duplicate documents using circulant MinHash, LSH banding and exact verification.

The pipeline avoids all-pairs comparison within a group without skipping any of its members:

1. Documents with identical shingle sets collapse into one node, however many copies there are.
2. In each LSH bucket, every node is compared only with the bucket's first node, its hub.
3. A bucket is resolved if its other nodes are now in one component. Nodes in unresolved buckets
   usually share just a passage. Prefix filtering (Xiao et al., "Efficient similarity joins for
   near duplicate detection", 2008) finds all remaining edges between their components.

Every edge is verified against the full texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetally.functions.columns import computed_once
from zonetally.llm.minhash import Shingling
from zonetally.llm.rows import row_key, wrap_rows_in_struct
from zonetally.llm.texts import make_text_udf
from zonetally.operators.graphs import connected_components, remap_values
from zonetally.operators.skew import LookupTable, join_lookup, prefilter_by_keys
from zonetally.workspace import checkpoint_with_metrics, materialize_to_parquet

# If prefix filtering would generate more candidate pairs than this, first compare against only the
# most representative node for each shingle. That usually merges a large cluster in one pass.
FEW_MEETINGS = 1 << 20


def near_duplicate_classes(
    documents: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts are split on ASCII whitespace, ASCII-lowercased and converted to sets of ``width``-word
    shingles; a shorter text is a single shingle. Sets with a Jaccard similarity of at least
    ``percent`` are connected. ``component_id`` is the smallest id in the connected component, and
    ``kept`` is true if it equals the row's own id.

    Null texts and texts with no words match nothing. Rows that share an id are handled separately.
    A null id is used as the ``component_id`` only if the component has no non-null id.
    """
    doc_id = F.col("key.id")
    component_id = F.col("first.id")
    return _assign_classes(documents, Shingling(width, percent)).select(
        doc_id.alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster and all rows with no words.

    Only one row per cluster is kept, even if it is repeated or shares its id with other members.
    """
    duplicate_keys = LookupTable(
        _assign_classes(documents, Shingling(width, percent))
        .filter("size > 0")
        .groupBy("key", (F.col("key") == F.col("first")).alias("wins"))
        .count()
        .filter("count > 1 OR NOT wins"),
        repeated_winners=F.count_if("wins"),
    )
    flagged_df = wrap_rows_in_struct(documents, _document_key()).join(
        duplicate_keys.hinted, "key", "left"
    )
    deduplicated_df = flagged_df.filter(F.isnull("wins"))
    if duplicate_keys.measured["repeated_winners"]:
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter("wins").dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")


def _document_key() -> Column:
    return row_key("doc_id", "text")


def _min_key() -> Column:
    """Return an aggregate expression for the smallest key, ordering null ids last."""
    return F.min(F.struct(F.isnull("key.id"), "key"))["key"]


def _assign_classes(documents: DataFrame, shingling: Shingling) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and its cluster's smallest key, ``first``."""
    signature_udf = make_text_udf(
        shingling.sign, "size long, digest binary, buckets array<long>"
    )
    signatures_df = documents.select(
        _document_key(), signature_udf("text").alias("signed")
    ).select("key", "signed.*")
    signatures_df = materialize_to_parquet(signatures_df, "signatures")
    nodes_df = materialize_to_parquet(
        signatures_df.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            _min_key().alias("key"),
            F.first("buckets").alias("buckets"),
            F.count("*").alias("rows"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    members_df = _get_bucket_members(nodes_df)
    candidate_nodes_df = members_df.groupBy("key", "node", "size").agg(
        F.sum("n").alias("centrality")
    )
    texts = documents.select(_document_key(), "text").join(
        LookupTable(candidate_nodes_df).hinted, "key"
    )
    texts = materialize_to_parquet(texts.drop("key").dropDuplicates(["node"]), "texts")
    spokes_df = members_df.filter("node != hub")
    pairs_df = spokes_df.select(
        F.col("hub").alias("a"), F.col("node").alias("b"), "size"
    ).distinct()
    edges_df = _verify_pairs(pairs_df, texts, shingling)
    components_df = connected_components(nodes_df.drop("buckets"), edges_df, stars=True)
    components_df = _resolve_components(
        materialize_to_parquet(components_df, "components"), spokes_df, texts, shingling
    )

    min_keys_df = components_df.groupBy("component").agg(
        _min_key().alias("first"), F.sum("rows").alias("n")
    )
    clustered_df = LookupTable(min_keys_df.filter("n > 1")).join_counted(
        components_df, ["component"], "n", "node"
    )
    assignments_df = join_lookup(
        signatures_df.drop("buckets"),
        clustered_df.select("digest", "first"),
        ["digest"],
        "left",
    )
    return assignments_df.select(
        "key", "size", F.coalesce("first", "key").alias("first")
    )


def _get_bucket_members(nodes_df: DataFrame) -> DataFrame:
    """Return the members of each multi-node ``bucket``, with its smallest node id as ``hub``."""
    exploded_df = nodes_df.select(
        "key", "node", "size", F.explode("buckets").alias("bucket")
    )
    buckets_df = exploded_df.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("n")
    )
    members_df = LookupTable(buckets_df.filter("n > 1")).join_counted(
        exploded_df, ["bucket"], "n", "node"
    )
    return materialize_to_parquet(members_df, "buckets")


def _verify_pairs(
    pairs_df: DataFrame, texts: DataFrame, shingling: Shingling
) -> DataFrame:
    """Keep pairs that meet the threshold. ``a`` may be a hot key; ``size`` refers to ``b``."""
    left_df = texts.select(
        F.col("node").alias("a"), F.struct("size", "text").alias("left")
    )
    right_df = texts.select(F.col("node").alias("b"), "text")
    left_df = prefilter_by_keys(left_df, pairs_df, ["a"])
    right_df = prefilter_by_keys(right_df, pairs_df, ["b"])
    size_cols = ("size", "left.size")
    candidates_df = (
        join_lookup(pairs_df, left_df, ["a"])
        .filter(100 * F.least(*size_cols) >= shingling.percent * F.greatest(*size_cols))
        .join(right_df.hint("merge"), "b")
    )
    is_similar_udf = F.arrow_udf(shingling.alike, "boolean")
    compared_df = computed_once(
        candidates_df, "alike", is_similar_udf("left.text", "text")
    )
    return compared_df.filter("alike").select(pairs_df.columns)


def _resolve_components(
    components_df: DataFrame,
    spokes_df: DataFrame,
    texts: DataFrame,
    shingling: Shingling,
) -> DataFrame:
    """Update each node's ``component`` with the edges that hub comparisons cannot find."""
    node_components_df = components_df.select("node", "component").hint("merge")
    spokes_df = materialize_to_parquet(
        spokes_df.filter("n > 2").drop("key").join(node_components_df, "node"), "spokes"
    )
    unresolved_df = (
        _filter_cross_component_groups(spokes_df, "bucket")
        .select("node", "component")
        .distinct()
    )
    index_df = _build_prefix_index(texts.join(unresolved_df, "node"), shingling)
    for is_first_pass in (True, False):
        index_df, metrics = checkpoint_with_metrics(
            index_df,
            meetings=F.sum(F.when(_is_probe(), F.col("holders").cast("double"))),
        )
        if not metrics["meetings"]:
            break
        representatives_only = is_first_pass and metrics["meetings"] > FEW_MEETINGS
        edges_df = _verify_pairs(
            _generate_candidate_pairs(
                index_df, representatives_only, shingling.percent
            ),
            texts,
            shingling,
        )
        component_edges_df = materialize_to_parquet(
            edges_df.select("bridge.*"), "bridges"
        )
        endpoints_df = component_edges_df.select(
            F.explode(F.array("a", "b")).alias("node")
        ).distinct()
        component_mapping = LookupTable(
            connected_components(endpoints_df, component_edges_df, stars=True).toDF(
                "old", "new"
            )
        )
        components_df = remap_values(components_df, "component", component_mapping)
        if not representatives_only:
            break
        index_df = remap_values(
            remap_values(index_df, "component", component_mapping),
            "dominant",
            component_mapping,
        )
    return components_df


def _filter_cross_component_groups(
    df: DataFrame, group_col: str, *agg_exprs: Column
) -> DataFrame:
    """Keep groups spanning several components, adding ``holders`` (row count) and ``agg_exprs``."""
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    group_stats = df.groupBy(group_col).agg(
        F.count("*").alias("holders"), spans_components, *agg_exprs
    )
    group_stats = LookupTable(group_stats.filter("mixed").drop("mixed"))
    return group_stats.join_counted(df, [group_col], "holders", "node")


def _build_prefix_index(texts: DataFrame, shingling: Shingling) -> DataFrame:
    """Index each node's rarest shingles. Similar nodes in different components share at least one.

    ``remaining`` counts the node's shingles that are at least as frequent as this one. It is an
    upper bound on the overlap of any pair for which this is the rarest shared shingle, so it must
    meet the threshold against the smallest set containing the shingle.
    """
    shingle_hashes = make_text_udf(shingling.hashes, "array<long>")("text")
    shingles_df = materialize_to_parquet(
        texts.withColumn("shingle", shingle_hashes).drop("text"), "shingles"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    remaining = F.col("remaining")
    return (
        _filter_cross_component_groups(
            shingles_df.withColumn("shingle", F.explode("shingle")),
            "shingle",
            F.min("size").alias("smallest"),
            F.max_by("component", "centrality").alias("dominant"),
        )
        .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * remaining >= shingling.percent * F.col("size"))
        .filter(
            _meets_jaccard_threshold(remaining, "size", "smallest", shingling.percent)
        )
    )


def _is_probe() -> Column:
    """Match entries outside the shingle's dominant component; every new edge involves one."""
    return F.col("component") != F.col("dominant")


def _meets_jaccard_threshold(
    overlap: Column, size: str, other_size: str, percent: int
) -> Column:
    return (100 + percent) * overlap >= percent * (F.col(size) + F.col(other_size))


def _generate_candidate_pairs(
    index_df: DataFrame, representatives_only: bool, percent: int
) -> DataFrame:
    """Pair each probe with all nodes sharing its shingle, or only the most representative one."""
    node_struct = F.struct("node", "component", "size", "remaining")
    probes_df = index_df.filter(_is_probe())
    if representatives_only:
        rank_key = F.struct(F.col("remaining") / F.col("size"), "centrality", "node")
        lookup_df = index_df.groupBy("shingle").agg(
            F.max_by(node_struct, rank_key).alias("a")
        )
    else:
        lookup_df = probes_df.select("shingle", node_struct.alias("a"))
    large_df = (probes_df if representatives_only else index_df).select(
        "shingle", node_struct.alias("b")
    )
    component_edge_expr = "struct(a.component AS a, b.component AS b) AS bridge"
    pairs_df = (
        join_lookup(large_df, lookup_df, ["shingle"])
        .filter("a.component != b.component")
        .filter(
            _meets_jaccard_threshold(
                F.least("a.remaining", "b.remaining"), "a.size", "b.size", percent
            )
        )
        .selectExpr("a.node AS a", "b.node AS b", "b.size", component_edge_expr)
    )
    return materialize_to_parquet(pairs_df.distinct(), "candidates")
