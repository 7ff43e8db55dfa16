"""Pack documents into training sequences without splitting any document that fits in one.

Pieces are hash-partitioned into pools of bounded size. Each pool is bin-packed by an island-model
genetic algorithm, with islands running in separate tasks. Between epochs, each island's best
solution migrates to the next island in its pool. The search uses only piece lengths, so it never
shuffles token IDs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonetally.llm.grouping import Island
from zonetally.llm.rows import wrap_rows_in_struct
from zonetally.llm.texts import iter_chunks
from zonetally.llm.tokenizing import TOKEN_ID_DTYPE, load_encoder
from zonetally.operators.skew import spread
from zonetally.workspace import checkpoint_with_metrics, materialize_to_parquet

_ISLANDS_PER_TASK = 16


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for each pool of about ``pool_size`` pieces.

    ``births`` is the number of offspring per island per epoch.
    """

    pool_size: int = 16384
    islands: int = 3
    population: int = 4
    epochs: int = 3
    births: int = 25
    seed: int = 0


def split_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token
    offset in the document), ``length`` and ``ids`` (32-bit little-endian). Null or empty text
    yields one piece containing only ``end_id``. Duplicate rows and rows with a null ``doc_id``
    each produce their own pieces.
    """
    encoder = load_encoder(documents.sparkSession, tokenizer_path)
    piece_bytes = capacity * TOKEN_ID_DTYPE.itemsize

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                pieces = [
                    (row, offset // piece_bytes, ids[offset : offset + piece_bytes])
                    for row, ids in enumerate(
                        encoder.get().encode(texts, end_id), rows.start
                    )
                    for offset in range(0, len(ids), piece_bytes)
                ]
                row, piece, ids = map(pa.array, zip(*pieces))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].take(row), "n": piece, "ids": ids}
                )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(split_batches, "doc_id long, n long, ids binary").select(
        "doc_id",
        F.col("n").cast("int").alias("piece"),
        (F.col("n") * capacity).alias("start"),
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack pieces into as few sequences as the search can find.

    Adds or replaces ``sequence_id`` and ``offset``. Every row, including duplicates, is assigned
    exactly once, and each sequence is contiguous from offset 0. Raises ``ValueError`` if any
    ``length`` is null or not between 1 and ``capacity``.
    """
    indexed = wrap_rows_in_struct(
        pieces, "length", F.monotonically_increasing_id().alias("item")
    )
    items = materialize_to_parquet(indexed, "pieces")
    length = F.col("length")
    n_rows, n_valid, n_partial = items.agg(
        F.count("*"),
        F.count_if(length.between(1, capacity)),
        F.count_if(length < capacity),
    ).first()
    if n_valid < n_rows:
        raise ValueError(
            f"{n_rows - n_valid} pieces have no length between 1 and {capacity}"
        )
    n_pools = n_partial // evolution.pool_size + 1
    members = F.sort_array(F.collect_list(F.struct("length", "item")), asc=False)
    pools = materialize_to_parquet(
        items.filter(length < capacity)
        .groupBy(F.pmod(F.xxhash64("item"), n_pools).alias("pool"))
        .agg(members.alias("members")),
        "pools",
    )
    sizes = F.col("members.length").cast("array<int>").alias("sizes")
    best_solutions = _evolve_pools(
        pools.select("pool", sizes), n_pools, capacity, evolution
    )
    bin_window = Window.partitionBy("pool", "bin").orderBy("members.item")
    assignments = (
        pools.join(best_solutions.hint("merge"), "pool")
        .select("pool", F.inline(F.arrays_zip("members", "bin")))
        .select(
            "members.item",
            F.first("members.item").over(bin_window).alias("sequence_id"),
            (F.sum("members.length").over(bin_window) - F.col("members.length")).alias(
                "offset"
            ),
        )
    )
    row = F.col("row").withField("sequence_id", F.coalesce("sequence_id", "item"))
    row = row.withField("offset", F.coalesce("offset", F.lit(0)))
    return (
        items.join(assignments.hint("merge"), "item", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and the piece start ``offsets`` for each ``sequence_id``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def _evolve_pools(
    pools: DataFrame, n_pools: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return each pool's best solution across islands, as a ``bin`` index per entry of ``sizes``."""
    empty_population = F.array().cast("array<array<int>>")
    island_ids = F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1)))
    islands = pools.select(
        "pool",
        island_ids.alias("island"),
        "sizes",
        empty_population.alias("population"),
    )
    n_tasks = n_pools * evolution.islands // _ISLANDS_PER_TASK
    for epoch in range(evolution.epochs):
        if epoch:
            islands = _migrate_elites(islands, evolution.islands)
        islands, metrics = checkpoint_with_metrics(
            _run_epoch(
                spread(islands, "pool", "island", tasks=n_tasks),
                epoch,
                capacity,
                evolution,
            ),
            surplus=F.max("surplus"),
        )
        if not metrics["surplus"]:
            break
    best_solution = F.min_by(F.col("population")[0], F.struct("surplus", "island"))
    return islands.groupBy("pool").agg(best_solution.alias("bin"))


def _migrate_elites(islands: DataFrame, n_islands: int) -> DataFrame:
    next_island = ((F.col("island") + 1) % n_islands).alias("island")
    elites = islands.select("pool", next_island, F.col("population")[0].alias("elite"))
    return islands.join(elites.hint("merge"), ["pool", "island"]).select(
        "pool",
        "island",
        "sizes",
        F.array_append("population", F.col("elite")).alias("population"),
    )


def _run_epoch(
    islands: DataFrame, epoch: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Evolve each island for one epoch; ``surplus`` is its best bin count minus the lower bound.

    The random seed is derived from the epoch, pool and island, so task retries are deterministic.
    """
    population_type = pa.list_(pa.list_(pa.int32()))

    def evolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            seed = [
                evolution.seed,
                epoch,
                row["pool"][0].as_py(),
                row["island"][0].as_py(),
            ]
            island = Island(row["sizes"][0].values.to_numpy(), capacity, seed)
            solutions = [
                solution.values.to_numpy().astype(np.int64)
                for solution in row["population"][0]
            ]
            solutions = solutions or island.founders(evolution.population)
            solutions = island.evolve(solutions, evolution.population, evolution.births)
            surplus = island.cost(solutions[0])[0] - island.fewest_possible
            population = pa.array(
                [[solution.astype(np.int32) for solution in solutions]], population_type
            )
            evolved = row.drop_columns("population").append_column(
                "population", population
            )
            yield evolved.append_column("surplus", pa.array([surplus]))

    output_schema = "pool long, island int, sizes array<int>, population array<array<int>>, surplus long"
    return islands.mapInArrow(evolve_batches, output_schema)
