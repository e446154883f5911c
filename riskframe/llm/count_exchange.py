"""Counting hashes over many chunks, and telling each chunk the totals of those that occur more than once.

The hash space has as many buckets as there are chunks, so a bucket is about as large as a chunk. A chunk counts its own
hashes, which leaves one entry even of the commonest, and sends each bucket one packed row.

Among very many chunks such a row would hold next to nothing. Buckets then form bands, and chunks teams, of the square
root of their number. A chunk sends one row per band; the relay of that team and band sums them up for the buckets, and
hands the answers back. A relay too is about as large as a chunk.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from riskframe.llm.arrays import from_binaries, to_binaries
from riskframe.session import get_shuffle_partitions

COUNTS_SCHEMA = "chunk int, band int, keys binary, counts binary"

# A chunk of 4 MB of text then still has some twenty shingles for each bucket.
_MAX_DIRECT_CHUNKS = 2**15


@dataclass(frozen=True)
class CountExchange:
    """In a task, `count` makes a chunk's rows and `totals_of` reads its answers. `answer` is the job in between."""

    n_chunks: int
    buckets_per_band: int = 1

    @classmethod
    def between(cls, n_chunks: int) -> Self:
        return cls(
            n_chunks, 1 if n_chunks <= _MAX_DIRECT_CHUNKS else math.isqrt(n_chunks)
        )

    def dealt_by(self, number: str, rows: DataFrame) -> GroupedData:
        """Group by the number of a chunk, band or relay. Hashing so few keys would load the tasks unevenly."""
        return rows.repartitionById(
            min(self.n_chunks, get_shuffle_partitions(rows.sparkSession)), number
        ).groupBy(number)

    def count(self, chunk: pa.Scalar, hashes: np.ndarray) -> pa.Table:
        return self._pack(chunk, *np.unique(self._keys_of(hashes), return_counts=True))

    def answer(self, counts: DataFrame) -> DataFrame:
        """The rows of all chunks, with only the hashes that occur more than once, and with their totals as counts."""
        if self.buckets_per_band == 1:
            return self.dealt_by("band", counts).applyInArrow(
                _aggregate_bucket, COUNTS_SCHEMA
            )
        direct = CountExchange(self.n_chunks)
        n_bands = -(-self.n_chunks // self.buckets_per_band)

        def sum_up(rows: pa.Table) -> pa.Table:
            keys, own_counts, _ = self._unpack(rows)
            keys, key_numbers = np.unique(keys, return_inverse=True)
            return direct._pack(
                rows["relay"][0], keys, np.bincount(key_numbers, own_counts)
            )

        def hand_back(rows: pa.Table, answers: pa.Table) -> pa.Table:
            keys, _, offsets = self._unpack(rows)
            return _filter_repeated_keys(
                rows, keys, direct._look_up(keys, answers), offsets
            )

        relay = expr(f"int(chunk DIV {self.buckets_per_band} * {n_bands} + band)")
        relays = self.dealt_by("relay", counts.withColumn("relay", relay))
        totals = direct.answer(relays.applyInArrow(sum_up, COUNTS_SCHEMA))
        return relays.cogroup(self.dealt_by("chunk", totals)).applyInArrow(
            hand_back, COUNTS_SCHEMA
        )

    def totals_of(self, hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
        """How often each of a chunk's hashes occurs in all chunks."""
        return self._look_up(self._keys_of(hashes), answers)

    def _keys_of(self, hashes: np.ndarray) -> np.ndarray:
        """A bucket, and 32 bits within it. Hashes that collide are counted together, so no total is too low."""
        return (hashes >> 32) % self.n_chunks << 32 | hashes & 0xFFFFFFFF

    def _look_up(self, keys: np.ndarray, answers: pa.Table) -> np.ndarray:
        answered, totals, _ = self._unpack(answers)
        return np.append(totals, np.float32(1))[pd.Index(answered).get_indexer(keys)]

    def _pack(self, chunk: pa.Scalar, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Sorted keys as one row per band. Where a band is one bucket, its keys need not name that."""
        bands = (keys >> 32) // self.buckets_per_band
        offsets = np.flatnonzero(np.diff(bands, prepend=-1, append=self.n_chunks))
        keys = keys.astype(np.uint32) if self.buckets_per_band == 1 else keys
        return _build_counts_table(
            pa.repeat(chunk, len(offsets) - 1),
            bands[offsets[:-1]].astype(np.int32),
            keys,
            counts,
            offsets,
        )

    def _unpack(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The keys and counts of packed rows, and where each row's begin."""
        counts, offsets = from_binaries(rows["counts"], np.float32)
        if self.buckets_per_band > 1:
            return from_binaries(rows["keys"], np.int64)[0], counts, offsets
        buckets = np.repeat(rows["band"].to_numpy().astype(np.int64), np.diff(offsets))
        return (
            buckets << 32 | from_binaries(rows["keys"], np.uint32)[0],
            counts,
            offsets,
        )


def _aggregate_bucket(rows: pa.Table) -> pa.Table:
    keys, offsets = from_binaries(rows["keys"], np.uint32)
    key_numbers, _ = pd.factorize(keys)
    totals = np.bincount(key_numbers, from_binaries(rows["counts"], np.float32)[0])[
        key_numbers
    ]
    return _filter_repeated_keys(rows, keys, totals, offsets)


def _filter_repeated_keys(
    rows: pa.Table, keys: np.ndarray, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    kept = np.flatnonzero(totals > 1)
    answers = _build_counts_table(
        rows["chunk"],
        rows["band"],
        keys[kept],
        totals[kept],
        np.searchsorted(kept, offsets),
    )
    return answers.filter(pc.greater(pc.binary_length(answers["keys"]), 0))


def _build_counts_table(
    chunks, bands, keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    keys = to_binaries(keys, offsets)
    counts = to_binaries(counts.astype(np.float32), offsets)
    return pa.table({"chunk": chunks, "band": bands, "keys": keys, "counts": counts})
