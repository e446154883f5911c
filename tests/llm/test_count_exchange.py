from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from riskframe.llm.arrays import mix64
from riskframe.llm.count_exchange import COUNTS_SCHEMA, CountExchange


def hash_values(values):
    return mix64(np.array(values, np.int64)).view(np.int64)


def count_chunk_hashes(exchange, chunk_id, hashes):
    return exchange.count(pa.scalar(chunk_id, pa.int32()), hashes)


@pytest.mark.parametrize("buckets_per_band", [1, 3, 11])
def test_each_chunk_receives_global_counts(spark, buckets_per_band):
    rng = np.random.default_rng(1)
    exchange = CountExchange(11, buckets_per_band)
    chunks = [
        hash_values([*rng.integers(3000, size=300), *[7] * 150]) for _ in range(8)
    ]
    chunks += [hash_values([]), hash_values([-1]), hash_values([-2, -2])]
    partial_counts = pa.concat_tables(
        count_chunk_hashes(exchange, *chunk) for chunk in enumerate(chunks)
    )
    # Combine the Arrow batches, because Spark would otherwise stop reading at the empty chunk's batch.
    responses = exchange.answer(
        spark.createDataFrame(partial_counts.combine_chunks(), COUNTS_SCHEMA)
    ).toArrow()
    expected_totals = Counter(np.concatenate(chunks).tolist())
    for chunk_id, hashes in enumerate(chunks):
        actual_totals = exchange.totals_of(
            hashes, responses.filter(pc.equal(responses["chunk"], chunk_id))
        )
        assert actual_totals.tolist() == [
            expected_totals[hash_value] for hash_value in hashes.tolist()
        ]
    assert 9 not in responses["chunk"].to_pylist()


@pytest.mark.parametrize("n_chunks", [100, 30_000, 1_000_000, 25_000_000])
def test_packs_many_hashes_per_row_regardless_of_chunk_count(n_chunks):
    hashes = hash_values(range(700_000))
    assert (
        len(count_chunk_hashes(CountExchange.between(n_chunks), 0, hashes))
        < len(hashes) / 20
    )
