"""SentencePiece BPE encoding and decoding, with deterministic BPE-dropout.

Encoding starts from single characters and keeps a priority queue of candidate merges between adjacent symbols. The
best-ranked merge is applied, leftmost first, and enqueues up to two new candidates. A merge is dropped if a hash of
the seed, document key, position and symbol pair falls below the dropout rate. The same word is therefore segmented
differently across positions and seeds, while a retried task produces exactly the same ids.
"""

import heapq
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from riskframe.functions.sql import ident
from riskframe.llm.arrays import (
    from_binaries,
    from_lists,
    mix64,
    mix64_scalar,
    lengths_to_offsets,
    concat_ranges,
    to_binaries,
    to_lists,
)
from riskframe.llm.tasks import with_arrow_columns, text_or_empty
from riskframe.llm.words import to_code_points

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_TOMBSTONE = -1
_NO_MERGE = np.iinfo(np.int32).max
# Keeps the symbol pair from overlapping the position bits in the hash input.
_PAIR_SHIFT = 28
# Chunks are bucketed by these maximum lengths and merged in vectorised batches. Longer chunks each use a heap.
_LOCK_STEP_LENGTHS = (4, 8, 16, 64, 256)
_PROBE_TEXT = "  Testing \N{LATIN SMALL LIGATURE FI}ne  tokenizations,\n\t12 \N{MUSICAL SYMBOL G CLEF} "


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no input normalisation, as required for lossless decoding."""

    def __init__(self, path: str | Path):
        processor = SentencePieceProcessor(model_file=str(path))
        self.unknown = processor.unk_id()
        self.n_ids = processor.vocab_size()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(self.n_ids)
            if not any(check(piece_id) for check in special_checks)
        }
        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(self.n_ids)], pa.binary()
        )

        char_vocab = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self.char_ids = np.full(max(char_vocab) + 2, self.unknown, np.int32)
        self.char_ids[list(char_vocab)] = list(char_vocab.values())
        merges = {
            vocab[piece[:split]] * self.n_ids + vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self.merge_pairs = pd.Index(list(merges))
        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in merges.values()],
            return_inverse=True,
        )[1]
        # Append a sentinel for index -1, which the lookup returns for pairs with no merge.
        self.merge_ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self.merge_results = np.array([*merges.values(), _TOMBSTONE], np.int32)
        bigrams = {pair for piece in vocab for pair in pairwise(piece)}
        self.neighbours = pd.Index(
            [vocab[left] * self.n_ids + vocab[right] for left, right in bigrams]
        )

        probe_ids = self.encode(pa.array([_PROBE_TEXT]), pa.array([0]), dropout=0)[
            0
        ].as_py()
        if self.unknown in self.byte_ids or probe_ids != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and without normalisation."
            )

    def encode(self, texts: pa.Array, keys: pa.Array, dropout: float) -> pa.ListArray:
        prefixed = [f" {text}" if text else "" for text in texts.to_pylist()]
        code_points = to_code_points("".join(prefixed))
        offsets = lengths_to_offsets([len(text) for text in prefixed])
        symbols = self.char_ids.take(code_points, mode="clip")

        # No merge can span a character bigram that appears in no piece, so split there into independent chunks.
        is_start = np.ones(len(symbols) + 1, bool)
        is_start[1:-1] = (
            self.neighbours.get_indexer(self.pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        is_start[offsets] = True
        _MergeQueue(
            self,
            symbols,
            is_start,
            concat_ranges(keys.to_numpy(), np.diff(offsets)),
            dropout,
        ).work_off()

        live_indices = np.flatnonzero(symbols != _TOMBSTONE)
        return self._with_byte_fallback(
            symbols[live_indices],
            code_points[live_indices],
            np.searchsorted(live_indices, offsets),
        )

    def decode(self, ids: pa.Array) -> pa.BinaryArray:
        values, offsets = from_lists(ids)
        # NULL ids arrive as NaN, which fails the range check.
        valid_ids = np.where(
            (values >= 0) & (values < self.n_ids), values, self.unknown
        ).astype(np.int32)
        data, piece_offsets = from_binaries(self.surfaces.take(valid_ids))
        prefixed = to_binaries(data, piece_offsets[offsets])
        return pc.if_else(
            pc.starts_with(prefixed, " "),
            pc.binary_replace_slice(prefixed, 0, 1, ""),
            prefixed,
        )

    def pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self.n_ids + right

    @cached_property
    def merges_by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(
                self.merge_pairs.tolist(),
                zip(self.merge_ranks.tolist(), self.merge_results.tolist()),
            )
        )

    def _with_byte_fallback(
        self, ids: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        is_unknown = ids == self.unknown
        n_bytes = np.ones(len(ids), np.int64)
        n_bytes[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_unknown], side="right"
        )
        ids = np.repeat(ids, n_bytes)
        utf8_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == self.unknown] = self.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return to_lists(ids, lengths_to_offsets(n_bytes)[offsets])


class _MergeQueue:
    """Applies BPE merges to `symbols` in place. Each candidate merge is stored at the index of its left symbol."""

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        is_start: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self.model = model
        self.symbols = symbols
        self.is_start = is_start
        self.keys = keys
        self.cutoff = int(dropout * 2**63)
        self.following = np.arange(1, len(symbols) + 1)
        self.preceding = np.arange(-1, len(symbols))
        self.ranks = np.full(len(symbols) + 1, _NO_MERGE, np.int32)
        self.results = np.empty(len(symbols), np.int32)
        self._propose(np.flatnonzero(~is_start[1:]))

    def work_off(self) -> None:
        bounds = np.flatnonzero(self.is_start)
        starts, lengths = bounds[:-1], np.diff(bounds)
        for prev_max_length, max_length in pairwise((1, *_LOCK_STEP_LENGTHS)):
            in_bucket = (lengths > prev_max_length) & (lengths <= max_length)
            offsets = np.arange(max_length)
            self._in_lock_step(
                np.where(
                    offsets < lengths[in_bucket, None],
                    starts[in_bucket, None] + offsets,
                    len(self.symbols),
                )
            )
        is_long = lengths > _LOCK_STEP_LENGTHS[-1]
        for start, length in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            self._with_heap(slice(start, start + length))

    def _in_lock_step(self, places: np.ndarray) -> None:
        """Merge a batch of chunks. `places` has one row of indices per chunk, padded with a no-merge sentinel index."""
        while len(places):
            best = places[:, 0] + self.ranks.take(places).argmin(axis=1)
            active_rows = np.flatnonzero(self.ranks[best] != _NO_MERGE)
            places = places.take(active_rows, axis=0)
            self._merge(best[active_rows])

    def _with_heap(self, chunk: slice) -> None:
        symbols = self.symbols[chunk].tolist()
        first_key = int(self.keys[chunk.start])
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols)))
        heap = []

        def get_pair_key(left: int) -> int | None:
            if left >= 0 and next_index[left] < len(symbols):
                return symbols[left] * self.model.n_ids + symbols[next_index[left]]
            return None

        def enqueue_merge(left: int) -> None:
            merge = self.model.merges_by_pair.get(pair := get_pair_key(left))
            if (
                merge
                and mix64_scalar((first_key + left) ^ (pair << _PAIR_SHIFT)) >> 1
                >= self.cutoff
            ):
                heapq.heappush(heap, (merge[0], left, pair, merge[1]))

        for position in range(len(symbols)):
            enqueue_merge(position)
        while heap:
            _, left, pair, merged_id = heapq.heappop(heap)
            if get_pair_key(left) == pair:
                right = next_index[left]
                symbols[left], symbols[right] = merged_id, _TOMBSTONE
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                enqueue_merge(prev_index[left])
                enqueue_merge(left)
        self.symbols[chunk] = symbols

    def _merge(self, left: np.ndarray) -> None:
        """Apply the merges at `left`, one per chunk, and enqueue the resulting candidate merges."""
        right = self.following[left]
        successor = self.following[right]
        self.symbols[left], self.symbols[right] = self.results[left], _TOMBSTONE
        self.ranks[left] = self.ranks[right] = _NO_MERGE
        self.following[left], self.preceding[successor] = successor, left
        self._propose(
            np.concatenate(
                [
                    self.preceding[left[~self.is_start[left]]],
                    left[~self.is_start[successor]],
                ]
            )
        )

    def _propose(self, left: np.ndarray) -> None:
        pairs = self.model.pair_keys(
            self.symbols[left], self.symbols[self.following[left]]
        )
        merge_indices = self.model.merge_pairs.get_indexer(pairs)
        merge_indices[
            mix64(self.keys[left] ^ (pairs << _PAIR_SHIFT)) >> 1 < self.cutoff
        ] = -1
        self.ranks[left], self.results[left] = (
            self.model.merge_ranks[merge_indices],
            self.model.merge_results[merge_indices],
        )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a `piece_ids` column and a `lossless` flag indicating whether the ids decode to the original text.

    With `dropout` 0 the ids match the SentencePiece library's, except that a literal U+2581 uses byte fallback, since
    it would otherwise decode as a space. With 1 no merges are applied. NULL or empty text yields an empty array, and
    text is never truncated. Rows with the same id (including NULL) and text get the same piece ids. Existing
    `piece_ids` and `lossless` columns are overwritten; other columns pass through. Empty input returns no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout must be from 0 to 1, not {dropout}.")
    key = xxhash64(lit(seed).cast("long"), col(ident(id_col)).cast("string"))
    kernel = partial(_encode_and_verify, model, dropout)
    return with_arrow_columns(
        docs,
        kernel,
        [text_or_empty(text_col), key],
        "piece_ids array<int>, lossless boolean",
        2**18,
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text.

    A NULL array decodes to an empty string. Control ids, NULLs and out-of-vocabulary ids are skipped, and invalid
    UTF-8 sequences are replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        return model.decode(batch)

    return make_valid_utf8(decode(ids).cast("string"))


def _encode_and_verify(
    model: PieceModel, dropout: float, texts: pa.Array, keys: pa.Array
) -> list[pa.Array]:
    ids = model.encode(texts, keys, dropout)
    return [ids, pc.equal(model.decode(ids), texts.cast(pa.binary()))]
