"""Tests that a reused Python worker does not retain cached memory between tasks."""

import numpy as np
import pyarrow as pa

from holdfast.llm import arrays
from holdfast.llm.corpus import map_batches


def test_hash_powers_cache_is_cleared_between_tasks(spark):
    def probe_and_populate_cache(batches):
        list(batches)
        initial_cache_size = arrays._hash_powers.cache_info().currsize
        arrays.span_hashes(np.ones(9, np.uint8), np.array([0]), np.array([9]))
        yield pa.record_batch({"inherited": [initial_cache_size]})

    num_tasks = 3 * spark.sparkContext.defaultParallelism
    cache_sizes_df = map_batches(
        spark.range(num_tasks, numPartitions=num_tasks),
        probe_and_populate_cache,
        "inherited long",
    )
    assert cache_sizes_df.collect() == [(0,)] * num_tasks
