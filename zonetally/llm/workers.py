"""Objects that are initialized once per Python worker and reused across tasks."""

from collections.abc import Callable

from pyspark.sql import SparkSession


class WorkerSingleton:
    """Broadcast the plain ``arguments`` for ``factory`` and call it lazily, once per worker.

    The instance may cache results but must not rely on that state: a worker can be lost at any time.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        worker_state = self._shared.value
        if "built" not in worker_state:
            worker_state["built"] = self._build(*worker_state["arguments"])
        return worker_state["built"]


class WordCache:
    """Bounded cache for the results of an expensive per-word function. Only short words are cached.

    The first words seen tend to be the most frequent, so a full cache does not evict entries. It
    is reset after many misses, in case the language has changed.
    """

    CAPACITY = 400_000
    LONGEST = 32

    def __init__(self, compute_fn: Callable[[list[str]], list]):
        self._compute = compute_fn
        self._known: dict = {}
        self._misses = 0

    def __call__(self, words: list[str]) -> list:
        if self._misses > 16 * self.CAPACITY:
            self._known, self._misses = {}, 0
        cache = self._known
        values = list(map(cache.get, words))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        self._misses += len(miss_indices)
        for i, value in zip(
            miss_indices, self._compute([words[i] for i in miss_indices])
        ):
            values[i] = value
        indices_to_cache = miss_indices[: self.CAPACITY - len(cache)]
        cache.update(
            (words[i], values[i])
            for i in indices_to_cache
            if len(words[i]) <= self.LONGEST
        )
        return values
