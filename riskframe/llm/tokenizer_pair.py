"""A byte-level BPE tokenizer (A) and a SentencePiece model (B), applied to the same bytes."""

import json
import os
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskframe.llm.arrays import (
    from_binaries,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_binaries,
    to_lists,
)
from riskframe.llm.words import SPACE, WordCache

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_WORDS_PER_BATCH = 1024
_MAX_CACHE_BYTES = 32 * 2**20

# UTF-8 leading bytes of characters that are guaranteed not to be ASCII or Unicode whitespace.
_IS_WORD_START_BYTE = np.array(
    [
        SPACE < byte < 0x7F or byte > 0xC2 and byte not in b"\xe1\xe2\xe3"
        for byte in range(256)
    ]
)

# Byte-level vocabularies map these bytes to their Latin-1 characters, and all others to code points starting at 256.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != SPACE
]
_NON_PRINTABLE_BYTES = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=256)
)


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the indices of single spaces that precede a word. No token crosses one, so they are safe split points."""
    spaces = np.flatnonzero(data[1:-1] == SPACE) + 1
    return spaces[(data[spaces - 1] != SPACE) & _IS_WORD_START_BYTE[data[spaces + 1]]]


class TokenizerPair:
    """Encodes with both tokenizers, treating special tokens as plain text. Paired attributes are ordered (A, B)."""

    def __init__(self, byte_level_path: str | Path, piece_model_path: str | Path):
        self._definition = Path(byte_level_path).read_text(encoding="utf-8")
        self._piece_model = Path(piece_model_path).read_bytes()
        self.surfaces = _get_byte_level_surface_forms(
            self._definition
        ), _get_piece_surface_forms(self._piece_model)
        self.lengths = [
            pc.binary_length(surfaces).to_numpy() for surfaces in self.surfaces
        ]
        self.n_a, self.n_b = map(len, self.surfaces)
        self.id_type = np.min_scalar_type(max(self.n_a, self.n_b) - 1)

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return token ids as (values, offsets) for A and for B. Each text must be empty or start with a space.

        A always round-trips its input exactly. Words that do not round-trip through B are dropped from both outputs.
        """
        data, text_offsets = from_binaries(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_word_starts(data)] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = self._words.of_words(
            to_binaries(data, boundaries).view(pa.string())
        )
        # Arrow's allocator retains the old buffers when the cache grows.
        pa.default_memory_pool().release_unused()
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        is_a = ids < self.n_a
        return [
            (
                (ids[indices] - base_id).astype(self.id_type),
                np.searchsorted(indices, offsets),
            )
            for indices, base_id in (
                (np.flatnonzero(is_a), 0),
                (np.flatnonzero(~is_a), self.n_a),
            )
        ]

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoded_batches = map(
            self._encode_run, map(list, batched(words, _WORDS_PER_BATCH))
        )
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded_batches])

    def _encode_run(self, words: list[str]) -> pa.ListArray:
        """Return each word's A ids, followed by its B ids offset by A's vocabulary size."""
        word_bytes = pa.array(words, pa.binary())
        a_ids, a_counts = self._byte_level_ids(word_bytes)
        # Strip the leading space, since SentencePiece adds its own.
        b_lists = pa.array(
            self._libraries[1].encode([word[1:] for word in words], num_threads=1),
            pa.list_(pa.int32()),
        )
        b_ids, b_offsets = from_lists(b_lists)
        is_lossless = np.asarray(
            pc.equal(
                pc.binary_join(to_lists(self.surfaces[1].take(b_ids), b_offsets), b""),
                word_bytes,
            )
        )
        counts = np.array([a_counts, np.diff(b_offsets)])
        starts = lengths_to_offsets(counts.ravel())[:-1].reshape(counts.shape)
        counts = counts * is_lossless
        gather_indices = concat_ranges(starts.T.ravel(), counts.T.ravel())
        return to_lists(
            np.concatenate([a_ids, b_ids + self.n_a])[gather_indices],
            lengths_to_offsets(counts.sum(axis=0)),
        )

    def _byte_level_ids(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return A's ids and per-word token counts. Words stay concatenated where safe, as long texts encode faster."""
        data, offsets = from_binaries(words)
        required_splits = np.setdiff1d(offsets, find_word_starts(data))
        texts = [
            data[start:stop].tobytes().decode()
            for start, stop in pairwise(required_splits)
        ]
        encodings = self._libraries[0].encode_batch_fast(
            texts, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return ids, np.diff(
            np.searchsorted(np.cumsum(self.lengths[0][ids]), offsets, "right")
        )

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._encode_words, pa.int32(), _MAX_CACHE_BYTES)

    @cached_property
    def _libraries(self) -> tuple[Tokenizer, SentencePieceProcessor]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        byte_level = Tokenizer.from_str(self._definition)
        byte_level.encode_special_tokens = True
        byte_level.no_truncation()
        byte_level.no_padding()
        return byte_level, SentencePieceProcessor(model_proto=self._piece_model)


def _get_byte_level_surface_forms(tokenizer_json: str) -> pa.BinaryArray:
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "Tokenizer A must be byte-level, split texts into words and leave them unnormalised."
        )
    if not all(token["special"] for token in config["added_tokens"]):
        raise ValueError("Tokenizer A may have no added tokens but special ones.")
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    tokens = (id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1))
    surfaces = [
        token.translate(_NON_PRINTABLE_BYTES).encode("latin-1") for token in tokens
    ]
    if sum(len(surface) == 1 for surface in surfaces) < 256:
        raise ValueError("Tokenizer A must have a token for every byte.")
    return pa.array(surfaces, pa.binary())


def _get_piece_surface_forms(model_proto: bytes) -> pa.BinaryArray:
    model = SentencePieceProcessor(model_proto=model_proto)
    pieces = [
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        for piece_id in range(model.vocab_size())
    ]
    if any(" " in piece.lstrip(" ") for piece in pieces):
        raise ValueError(
            "Tokenizer B may have no piece that reaches from one word into the next."
        )
    surfaces = [
        bytes.fromhex(piece[3:5]) if model.is_byte(i) else piece.encode()
        for i, piece in enumerate(pieces)
    ]
    return pa.array(surfaces, pa.binary())
