"""Word shingling, and per-document profiles of shared shingles ordered by ascending document frequency.

Computing document frequencies is the only step of a similarity join that processes every shingle in the corpus, so it
is kept cheap. Documents are hash-partitioned into chunks, which aggregate their counts through a `CountExchange` and
receive totals only for shingles that occur in more than one document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from riskframe.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_per_row,
    from_binaries,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_binaries,
    to_lists,
)
from riskframe.llm.count_exchange import COUNTS_SCHEMA, CountExchange
from riskframe.llm.tasks import iter_text_slices
from riskframe.llm.words import hash_spans, is_ascii_space

_PROFILES_SCHEMA = "digest binary, id long, size long, n_shared long, shared binary, prefix array<long>"


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, as (values, offsets).

    Splits on ASCII whitespace and lowercases only A-Z. A non-blank text shorter than `width` words yields one shingle.
    """
    results = [
        _shingle_slice(texts[row_slice], width)
        for row_slice in iter_text_slices(texts, 2**18)
    ]
    lengths = np.concatenate([np.diff(offsets) for _, offsets in results])
    return np.concatenate([values for values, _ in results]), lengths_to_offsets(
        lengths
    )


def _shingle_slice(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = from_binaries(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    boundaries = np.flatnonzero(np.diff(is_ascii_space(data), prepend=True))
    word_starts = boundaries[::2]
    word_hashes = hash_spans(data, word_starts, boundaries[1::2] - word_starts)
    word_offsets = np.searchsorted(word_starts, text_offsets)

    # Zero-pad each text so that one with fewer than `width` words still forms a full shingle.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width - 1), 0)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingle_starts = concat_ranges(
        word_offsets[:-1] + (width - 1) * np.arange(len(texts)), n_shingles
    )
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for i in range(width):
        hashes = hashes * GOLDEN_GAMMA + padded[shingle_starts + i]
    return distinct_per_row(
        mix64(hashes).view(np.int64), lengths_to_offsets(n_shingles)
    )


def build_shingle_profiles(
    texts: DataFrame, width: int, threshold_pct: int, n_chunks: int
) -> DataFrame:
    """Build a prefix-filter profile for each of the distinct `texts` (digest, text): `id`, shingle set `size`, and:

    - `shared`: the `n_shared` shingles that also occur in other documents, sorted and packed as 64-bit integers;
    - `prefix`: the least frequent of those, rarest first. The prefixes of two similar sets always overlap.

    Both are empty if a document cannot reach `threshold_pct` similarity with any other, as is usually the case.
    """
    exchange = CountExchange.between(n_chunks)

    def count_shingles(docs: pa.Table) -> pa.Table:
        return exchange.count(
            docs["chunk"][0],
            compute_shingle_sets(docs["text"].combine_chunks(), width)[0],
        )

    chunk_id = pmod(xxhash64("digest"), lit(n_chunks)).cast("int")
    chunks = exchange.dealt_by("chunk", texts.withColumn("chunk", chunk_id))
    totals = exchange.answer(chunks.applyInArrow(count_shingles, COUNTS_SCHEMA))
    cogrouped = chunks.cogroup(exchange.dealt_by("chunk", totals))
    return cogrouped.applyInArrow(
        lambda docs, counts: _profile_chunk(
            docs, counts, width, threshold_pct, exchange
        ),
        _PROFILES_SCHEMA,
    )


def _profile_chunk(
    docs: pa.Table,
    totals: pa.Table,
    width: int,
    threshold_pct: int,
    exchange: CountExchange,
) -> pa.Table:
    shingles, offsets = compute_shingle_sets(docs["text"].combine_chunks(), width)
    doc_freqs = exchange.totals_of(shingles, totals)
    shared_indices = np.flatnonzero(doc_freqs > 1)
    unpruned_offsets = np.searchsorted(shared_indices, offsets)

    # A match shares at least `min_overlap` shingles, so the prefix can omit the `min_overlap - 1` most frequent.
    sizes = np.diff(offsets)
    n_shared = np.diff(unpruned_offsets)
    min_overlap = np.maximum(-(-threshold_pct * sizes // 100), 1)
    n_prefix = np.maximum(n_shared - min_overlap + 1, 0)
    n_shared[n_prefix == 0] = 0
    shared_indices = shared_indices[concat_ranges(unpruned_offsets[:-1], n_shared)]
    shared = shingles[shared_indices]
    shared_offsets = lengths_to_offsets(n_shared)
    by_frequency = shared[
        np.lexsort(
            (doc_freqs[shared_indices], np.repeat(np.arange(len(docs)), n_shared))
        )
    ]
    prefix = to_lists(
        by_frequency[concat_ranges(shared_offsets[:-1], n_prefix)],
        lengths_to_offsets(n_prefix),
    )
    return pa.table(
        {
            "digest": docs["digest"],
            "id": docs["chunk"][0].as_py() << 32
            | pc.rank(docs["digest"]).to_numpy().astype(np.int64),
            "size": sizes,
            "n_shared": n_shared,
            "shared": to_binaries(shared, shared_offsets),
            "prefix": prefix,
        }
    )
