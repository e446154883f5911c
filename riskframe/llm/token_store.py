"""Storage for a corpus as a single sequence of token ids, encoded in patched frame-of-reference (PFOR) blocks.

    <folder>/segments   whole documents, about a million ids per row: `blocks`, `block_starts`, `doc_ids`, `lengths`
    <folder>/parts      the global offset of the first token in each sorted range partition

Segments are stored as binary values in uncompressed Parquet files, so Spark's built-in writer commits them exactly
once on any file system, even when tasks are retried.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, struct, xxhash64

from riskframe.functions.sql import ident
from riskframe.llm.arrays import lengths_to_offsets, to_binaries, to_lists
from riskframe.llm.patched_blocks import BLOCK, decode_blocks, encode_blocks
from riskframe.llm.tasks import share, text_or_empty, iter_text_slices
from riskframe.llm.vocabularies import TextEncoder
from riskframe.sources.folders import Folder
from riskframe.sources.tables import create_small_dataframe

SEGMENT_TEXT_BYTES = 4 * 2**20

_SEGMENT_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "block_starts array<int>, blocks binary"
)
# Rows are megabytes each. Use small row groups and check their size after every row to bound writer and reader memory.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class TokenStore:
    folder: Folder

    def write(
        self,
        docs: DataFrame,
        tokenizer: str | Path,
        eos_id: int,
        percentile: float = 90,
        segment_text_bytes: int = SEGMENT_TEXT_BYTES,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> None:
        """Tokenize each text in full, append `eos_id`, and write the tokens in ascending order of integer document id.

        A NULL or empty text is stored as `eos_id` alone. NULL ids sort first. Rows with duplicate ids are all kept,
        ordered by text hash. Other columns are ignored, and an empty input produces an empty store.
        """
        if not 0 < percentile <= 100:
            raise ValueError(
                f"percentile must be above 0 and at most 100, not {percentile}."
            )
        spark = docs.sparkSession
        encoder = share(spark, TextEncoder(tokenizer))

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offset = 0
            for batch in batches:
                for row_slice in iter_text_slices(batch["text"], segment_text_bytes):
                    ids, offsets = encoder.value.encode(batch["text"][row_slice])
                    ids = np.insert(ids, offsets[1:], eos_id)
                    yield _build_segment_batch(
                        offset,
                        batch["id"][row_slice],
                        np.diff(offsets) + 1,
                        *encode_blocks(ids, percentile),
                    )
                    offset += len(ids)

        sort_keys = col("id"), xxhash64("text")
        texts = docs.select(
            col(ident(id_col)).cast("long").alias("id"),
            text_or_empty(text_col).alias("text"),
        )
        segments = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(encode_partition, _SEGMENT_SCHEMA)
        )
        segments.write.options(**_FILE_OPTIONS).parquet(self.folder.locate("segments"))

        # This collects only one row per non-empty partition.
        totals = sorted(
            self._segments().groupBy("part").agg(F.sum("n_tokens")).collect()
        )
        starts = zip(
            (part for part, _ in totals),
            accumulate((n_tokens for _, n_tokens in totals), initial=0),
        )
        self.folder.write_table(
            "parts",
            create_small_dataframe(spark, starts, "part int, part_start long").coalesce(
                1
            ),
        )

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` (packed little-endian 32-bit integers) for each document."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in _iter_rows(batches):
                lengths = segment["lengths"].values.to_numpy()
                offsets = lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": segment["doc_ids"].values,
                        "start": segment["start"].as_py() + offsets[:-1],
                        "n_tokens": lengths,
                        "ids": to_binaries(
                            _decode_range(segment, 0, offsets[-1]).astype("<u4"),
                            offsets,
                        ),
                    }
                )

        return self._placed_segments().mapInArrow(
            decode, "doc_id long, start long, n_tokens long, ids binary"
        )

    def window(self, start: int, stop: int) -> DataFrame:
        """Return the token ids in the global range [`start`, `stop`), as one (start, ids) row per overlapping segment.

        Only the segments that overlap the window are read, and only the overlapping blocks are decoded.
        """

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in _iter_rows(batches):
                segment_start = segment["start"].as_py()
                read_start = max(start, segment_start)
                ids = _decode_range(
                    segment,
                    read_start - segment_start,
                    min(stop - segment_start, segment["n_tokens"].as_py()),
                )
                yield pa.record_batch(
                    {
                        "start": [read_start],
                        "ids": _to_singleton_list(ids.astype(np.int64)),
                    }
                )

        overlap = least(col("start") + col("n_tokens"), lit(stop)) - greatest(
            "start", lit(start)
        )
        overlapping = self._placed_segments().filter(overlap > 0)
        return overlapping.filter(_build_pushdown_filter(overlapping)).mapInArrow(
            decode, "start long, ids array<long>"
        )

    def _segments(self) -> DataFrame:
        return self.folder.spark.read.schema(_SEGMENT_SCHEMA).parquet(
            self.folder.locate("segments")
        )

    def _placed_segments(self) -> DataFrame:
        segments = self._segments().join(
            broadcast(self.folder.read_table("parts")), "part"
        )
        return segments.withColumn("start", col("part_start") + col("offset"))


def _build_segment_batch(
    offset: int,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    data: np.ndarray,
    block_starts: np.ndarray,
):
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "offset": [offset],
            "n_tokens": [int(lengths.sum())],
            "doc_ids": _to_singleton_list(doc_ids),
            "lengths": _to_singleton_list(lengths),
            "block_starts": _to_singleton_list(block_starts.astype(np.int32)),
            "blocks": [data.tobytes()],
        }
    )


def _build_pushdown_filter(segments: DataFrame) -> Column:
    """Build a predicate on stored columns for a contiguous range of segments, so Parquet can skip other row groups."""
    part, offset = col("part"), col("offset")
    first, last = segments.agg(
        F.min(struct(part, offset)), F.max(struct(part, offset))
    ).first()
    if first is None:
        return lit(False)
    lower_bound = (part > first.part) | (
        (part == first.part) & (offset >= first.offset)
    )
    return lower_bound & (
        (part < last.part) | ((part == last.part) & (offset <= last.offset))
    )


def _decode_range(segment: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    block_starts = segment["block_starts"].values.to_numpy()[
        start // BLOCK : -(-stop // BLOCK)
    ]
    values = decode_blocks(
        np.frombuffer(segment["blocks"].as_buffer(), np.uint8), block_starts
    )
    return values[start % BLOCK :][: stop - start]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _to_singleton_list(values) -> pa.ListArray:
    return to_lists(values, np.array([0, len(values)]))
