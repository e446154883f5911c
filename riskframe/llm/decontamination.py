"""Detect benchmark contamination in training texts by approximate string matching.

An item that may differ by k edits is split into k + 1 pieces, at least one of which must match exactly. All exact piece
hits are found in one pass. Short pieces produce false positives, so hits are verified in two steps, neither of which
drops a true match. Adjacent pieces form groups that fit one machine word, and by the same pigeonhole argument some
group of j pieces has fewer than j edits. Each hit's group is checked first, and the full item only if that passes.
Within a group, split points are chosen to make the pieces as rare as possible.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, inline, struct

from riskframe.functions.sql import ident
from riskframe.llm.arrays import merge_windows
from riskframe.llm.edit_distance import (
    WORD_BITS,
    find_best_match_span,
    min_edit_distances,
)
from riskframe.llm.piece_hits import PieceFinder
from riskframe.llm.rare_pieces import RarityModel
from riskframe.llm.tasks import with_arrow_columns, text_or_empty
from riskframe.llm.words import SPACE, NormalizedTexts, fold
from riskframe.operators.joins import join_lookup
from riskframe.operators.ordered import with_running_totals
from riskframe.session import checkpoint

log = logging.getLogger(__name__)

# A block is indexed as a whole, using about 10 bytes per character. Every task holds all the blocks of one scan.
MAX_BLOCK_CHARS = 4_000_000
BLOCKS_PER_SCAN = 8

# Code point ranges of scripts without spaces, where a word may end anywhere: Thai and Lao, Myanmar, Khmer, kana, CJK.
_UNSPACED_RANGES = [
    0x0E00,
    0x0F00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0x3100,
    0x3400,
    0xA000,
    0x20000,
    0x40000,
]
_LEAKS_SCHEMA = "leaks array<struct<item_no: int, distance: int, item_chars: int, start: int, end: int>>"


class ItemIndex:
    """An index of benchmark item pieces, used to search for those items in a batch of texts."""

    def __init__(
        self,
        items: Sequence[str],
        error_percent: int,
        min_edited_chars: int,
        min_item_chars: int = 1,
    ):
        self.points, self.offsets, _ = fold(items)
        self.lengths = np.maximum(np.diff(self.offsets) - 1, 0)
        self.is_short = self.lengths < min_edited_chars
        self.budgets = np.where(self.is_short, 0, self.lengths * error_percent // 100)
        self.skipped = np.flatnonzero(
            (self.lengths > 0) & (self.lengths < min_item_chars)
        )
        groups, even_splits = [], []
        for item_no in np.flatnonzero(self.lengths >= max(min_item_chars, 1)).tolist():
            offset, length, max_edits = (
                int(values[item_no])
                for values in (self.offsets, self.lengths, self.budgets)
            )
            splits = [
                offset + length * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for pieces in _group_pieces(list(pairwise(splits))):
                start, stop = pieces[0][0], pieces[-1][1]
                even_splits.append([start, *(end for _, end in pieces)])
                groups.append(
                    (item_no, start, min(stop - start, WORD_BITS), len(pieces) - 1)
                )
        self.groups = np.array(
            groups,
            [("item_no", "i4"), ("start", "i4"), ("length", "i4"), ("budget", "i4")],
        )
        self.group_of_piece, starts, lengths = _select_rare_pieces(
            self.points, even_splits
        )
        # Only a single-piece group can exceed a machine word. The remainder is verified with the full item.
        self.finder = PieceFinder(self.points, starts, np.minimum(lengths, WORD_BITS))

    def search(self, texts: pa.Array) -> list[list[list[tuple]]]:
        """Return, for each text, the best match of every item it contains."""
        return _search_blocks([self], texts)

    def occurrences(self, normalized: NormalizedTexts) -> Iterator[tuple]:
        """Yield (row, item_no, distance, item_chars, start, end) for each item found in each text."""
        for (row, item_no), starts in sorted(self._likely_starts(normalized).items()):
            item = _decode_code_points(
                self.points[self.offsets[item_no] : self.offsets[item_no + 1] - 1]
            )
            max_edits = int(self.budgets[item_no])
            text_start = int(normalized.offsets[row])
            text_stop = int(normalized.offsets[row + 1]) - 1
            matches = []
            for window_start, window_stop in merge_windows(
                sorted(starts), max_edits, len(item) + max_edits
            ):
                window_start = max(window_start, text_start)
                distance, start, end = find_best_match_span(
                    item,
                    _decode_code_points(
                        normalized.points[window_start : min(window_stop, text_stop)]
                    ),
                )
                matches.append((distance, window_start + start, window_start + end))
            distance, start, end = min(matches)
            if distance <= max_edits:
                yield row, item_no, distance, len(item), normalized.origins[
                    start
                ], normalized.origins[end - 1] + 1

    def _likely_starts(
        self, normalized: NormalizedTexts
    ) -> dict[tuple[int, int], set[int]]:
        """Return candidate item start positions by (row, item_no), from the piece hits whose group also matches."""
        starts = defaultdict(set)
        for positions, pieces in self.finder.hits(normalized.points):
            groups = self.groups[self.group_of_piece[pieces]]
            ends = positions + self.finder.lengths[pieces]
            shifts = positions - self.finder.starts[pieces]
            is_candidate = self._are_close(
                groups, normalized.points, groups["start"] + shifts
            )
            is_whole_words = _word_boundary_mask(
                normalized.points, positions
            ) & _word_boundary_mask(normalized.points, ends)
            is_candidate &= is_whole_words | ~self.is_short[groups["item_no"]]
            rows = np.searchsorted(normalized.offsets, ends[is_candidate]) - 1
            item_nos = groups["item_no"][is_candidate]
            item_starts = self.offsets[item_nos] + shifts[is_candidate]
            for row, item_no, start in zip(
                rows.tolist(), item_nos.tolist(), item_starts.tolist()
            ):
                starts[row, item_no].add(start)
        return starts

    def _are_close(
        self, groups: np.ndarray, text: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return whether each group matches near its position within its edit budget.

        Only the low byte of each code point is compared, which may underestimate a distance but never overestimates it.
        """
        patterns = self.points.take(
            groups["start"][:, None] + np.arange(WORD_BITS), mode="clip"
        ).astype(np.uint8)
        window_offsets = np.arange((groups["length"] + 2 * groups["budget"]).max())
        columns = text.take(
            window_offsets[:, None] + positions - groups["budget"], mode="clip"
        ).astype(np.uint8)
        match_masks = (
            np.packbits(patterns == column[:, None], bitorder="little").view("<u8")
            for column in columns
        )
        return min_edit_distances(match_masks, groups["length"]) <= groups["budget"]


def _search_blocks(
    indexes: Sequence[ItemIndex], texts: pa.Array
) -> list[list[list[tuple]]]:
    """Normalize the texts once and search them with each block's index. Items are numbered across all blocks."""
    normalized = fold(texts.to_pylist())
    leaks = [[] for _ in range(len(texts))]
    item_offset = 0
    for index in indexes:
        for row, item_no, *occurrence in index.occurrences(normalized):
            leaks[row].append((item_offset + item_no, *occurrence))
        item_offset += len(index.lengths)
    return [leaks]


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


def _word_boundary_mask(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position is a word boundary. Position 0 wraps around to the last text's trailing space."""
    adjacent_chars = code_points.take([positions - 1, positions], mode="wrap")
    return (
        (adjacent_chars == SPACE)
        | (np.searchsorted(_UNSPACED_RANGES, adjacent_chars, "right") % 2 == 1)
    ).any(axis=0)


def _group_pieces(pieces: list[tuple[int, int]]) -> Iterator[Sequence[tuple[int, int]]]:
    """Partition adjacent pieces into groups of nearly equal size that each fit in a machine word."""
    max_group_size = max(1, WORD_BITS // max(end - start for start, end in pieces))
    n_groups = -(-len(pieces) // max_group_size)
    return (
        pieces[start:stop]
        for start, stop in pairwise(
            len(pieces) * n // n_groups for n in range(n_groups + 1)
        )
    )


def _select_rare_pieces(
    code_points: np.ndarray, even_splits: list[list[int]]
) -> np.ndarray:
    """Adjust each group's even splits for rarity, and return three rows: the group, start and length of every piece."""
    rarity_model = RarityModel(code_points)
    n_splits = np.array([len(splits) for splits in even_splits])
    pieces = [np.empty((3, 0), int)]
    for size in np.unique(n_splits).tolist():
        groups = np.flatnonzero(n_splits == size)
        splits = rarity_model.best_cuts(
            np.array([even_splits[group] for group in groups])
        )
        pieces.append(
            [
                np.repeat(groups, size - 1),
                splits[:, :-1].ravel(),
                np.diff(splits).ravel(),
            ]
        )
    return np.hstack(pieces).astype(np.int32)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 10,
    min_edited_chars: int = 16,
    min_item_chars: int = 1,
    max_block_chars: int = MAX_BLOCK_CHARS,
    blocks_per_scan: int = BLOCKS_PER_SCAN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and `benchmark` item (item_id, text) that it contains within the edit budget.

    Both sides are normalized to ignore case, punctuation and layout. An item of `item_chars` normalized characters may
    differ by `error_percent` of them, rounded down. The columns are the id, `item_id`, `distance`, `item_chars`, and
    `start` and `end` as code point offsets in the original text. Ties in edit distance go to the first occurrence.

    An item shorter than `min_edited_chars` must match exactly and on word boundaries. Every item with a letter or digit
    is searched for, unless the caller raises `min_item_chars`, in which case the skipped items are logged.

    NULL or empty texts and items never match. Duplicate documents produce duplicate rows, items are deduplicated, NULL
    ids are passed through, and extra columns are ignored. If either table is empty, so is the result. Texts of any
    length are searched in full and never shuffled: the benchmark is broadcast in blocks of about `max_block_chars`,
    with `blocks_per_scan` blocks per scan of the documents.
    """
    if not 0 <= error_percent < 50:
        raise ValueError(f"error_percent must be from 0 to 49, not {error_percent}.")
    docs = docs.select(
        col(ident(id_col)).alias("id"), text_or_empty(text_col).alias("text")
    )
    scans = list(
        batched(_split_into_blocks(benchmark, max_block_chars), blocks_per_scan)
    )

    def build_index(items: pa.Table) -> ItemIndex:
        index = ItemIndex(
            items["text"].to_pylist(), error_percent, min_edited_chars, min_item_chars
        )
        if len(index.skipped):
            log.warning(
                "Items too short to be searched for: %s",
                items["item_id"].take(index.skipped).to_pylist(),
            )
        return index

    def scan_for_leaks(blocks: Sequence[DataFrame]) -> DataFrame:
        item_tables = [block.toArrow() for block in blocks]
        search = partial(_search_blocks, list(map(build_index, item_tables)))
        item_ids = pa.concat_tables(item_tables)["item_id"]
        # Combine into one chunk, because Spark stops reading an Arrow table at the first empty chunk.
        item_ids = pa.table(
            {
                "item_no": np.arange(len(item_ids), dtype=np.int32),
                "item_id": item_ids.combine_chunks(),
            }
        )
        leaks = with_arrow_columns(docs, search, [col("text")], _LEAKS_SCHEMA).select(
            "id", inline("leaks")
        )
        leaks = join_lookup(
            leaks, broadcast(docs.sparkSession.createDataFrame(item_ids)), ["item_no"]
        )
        # Checkpoint each scan so that Spark can release its broadcast before the next one is created.
        return checkpoint(leaks) if len(scans) > 1 else leaks

    leaks = reduce(DataFrame.union, map(scan_for_leaks, scans))
    return leaks.select(
        col("id").alias(id_col), "item_id", "distance", "item_chars", "start", "end"
    )


def _split_into_blocks(benchmark: DataFrame, max_chars: int) -> list[DataFrame]:
    """Deduplicate the items and split them into blocks that exceed `max_chars` by less than one item."""
    items = benchmark.select("item_id", text_or_empty("text").alias("text")).distinct()
    n_chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    if n_chars <= max_chars:
        return [items]
    items = checkpoint(
        with_running_totals(
            items, [], struct("item_id", "text"), {"n_chars": "length(text) + 1"}
        )
    )
    block_id = floor((col("n_chars") - 1) / max_chars)
    return [
        items.filter(block_id == i).select("item_id", "text")
        for i in range(-(-n_chars // max_chars))
    ]
