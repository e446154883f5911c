"""Pretrained tokenizer files, and text encoding with the `tokenizers` library."""

import json
import os
import re
from collections.abc import Iterable
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskframe.llm.arrays import lengths_to_offsets, to_lists
from riskframe.llm.words import WordCache

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Word-level BPE preprocessing: lowercase, drop whitespace, and split letters, digits and symbols apart.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Word-level tokenizers always encode a digit as its own token, so one can delimit words that are encoded together.
_END_MARK = "7"
_WORDS_PER_BATCH = 256


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve a tokenizer file from a path, or from a bare file name relative to TOKENIZER_DIR."""
    if os.path.dirname(name):
        return Path(name)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {name}, or set TOKENIZER_DIR to its folder."
        )
    return Path(os.environ["TOKENIZER_DIR"], name)


def is_word_level_tokenizer(config: dict) -> bool:
    """Return whether `config` describes a word-level tokenizer, whose tokens never span whitespace."""
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and config["model"]["type"] == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "ignore_merges"),
            )
        )
        and not any(
            token["normalized"]
            or token["single_word"]
            or re.search(r"[\s\d]", token["content"])
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Encodes texts with the `tokenizers` library, without adding special tokens, truncating or padding.

    With a word-level tokenizer, each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.by_words = is_word_level_tokenizer(json.loads(self.definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts, as (values, offsets)."""
        return (
            self._words.apply(texts)
            if self.by_words
            else self._encode_texts(texts.to_pylist())
        )

    def _encode_texts(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        ), lengths_to_offsets([len(ids) for ids in id_lists])

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in delimited batches, since the overhead of a tokenizer call is as large as encoding a word."""
        ids, _ = self._encode_texts(
            f" {_END_MARK} ".join([*batch, ""])
            for batch in batched(words, _WORDS_PER_BATCH)
        )
        marker_indices = np.flatnonzero(ids == self._encode_texts([_END_MARK])[0])
        word_ends = marker_indices[
            lengths_to_offsets([word.count(_END_MARK) + 1 for word in words])[1:] - 1
        ]
        return to_lists(
            np.delete(ids, word_ends),
            lengths_to_offsets(np.diff(word_ends, prepend=-1) - 1),
        )

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._encode_words, pa.uint32())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
