"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash space (FracMinHash).

All texts share one threshold, so they are sampled at the same rate and a fingerprint grows with its text. Unlike a
fixed-size sketch, it can therefore estimate the containment of a short text in a very long one. Merging the
fingerprints of several texts gives the fingerprint of their union. Everything here is a Spark SQL expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    col,
    concat,
    conv,
    count,
    explode,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskframe.functions.sql import ident, idents
from riskframe.llm.tasks import let, text_or_empty
from riskframe.operators.joins import join_lookup
from riskframe.session import repartition_small_input

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HEX_DIGITS = 16


@dataclass(frozen=True)
class ScaledSketch:
    """A FracMinHash sketch that samples one in `scale` distinct `width`-word shingles as sorted 63-bit hashes.

    If a text is so short that no hash falls below the threshold, its minimum hash is kept so that such texts remain
    distinguishable. Merging preserves this fallback. Only fingerprints built with the same settings are comparable.
    """

    width: int = 5
    scale: int = 8
    seed: int = 0

    def __post_init__(self):
        if self.width < 1 or self.scale < 1:
            raise ValueError("width and scale must be at least 1.")

    def of(self, text: Column) -> Column:
        """Fingerprint a text, ignoring case and spacing. A text with fewer than `width` words is a single shingle."""

        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle(first_word: Column, index: Column) -> Column:
                next_words = (
                    get(word_hashes, index + offset) for offset in range(1, self.width)
                )
                return shiftrightunsigned(
                    xxhash64(lit(self.seed), first_word, *next_words), 1
                )

            return transform(
                F.slice(
                    word_hashes, 1, greatest(size(word_hashes) - self.width + 1, lit(1))
                ),
                hash_shingle,
            )

        word_hashes = transform(
            regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0),
            lambda word: xxhash64(word),
        )
        return self.thinned(let(word_hashes, hash_shingles))

    def thinned(self, hashes: Column) -> Column:
        """Downsample hashes to a fingerprint. A smaller-`scale` fingerprint gives the same result as its source text."""

        def filter_hashes(all_hashes: Column) -> Column:
            limit = greatest(array_min(all_hashes), lit(self._threshold))
            return let(
                limit, lambda max_hash: F.filter(all_hashes, lambda h: h <= max_hash)
            )

        return sort_array(array_distinct(let(hashes, filter_hashes)))

    def merged(self, left: Column, right: Column) -> Column:
        """Return the fingerprint of the union of both texts' shingles."""
        return self.thinned(concat(left, right))

    def sample(self, fingerprint: Column) -> Column:
        """Return the hashes within the threshold, a uniform sample of one in `scale` shingles."""
        return F.filter(fingerprint, lambda h: h <= self._threshold)

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of `query` shingles found in `reference`; NULL if `query` is too short to sample."""
        return try_divide(
            size(array_intersect(self.sample(query), reference)),
            size(self.sample(query)),
        )

    @property
    def _threshold(self) -> int:
        return (2**63 - 1) // self.scale


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts. Equal fingerprints score 1, including empty ones."""
    n_intersection = size(array_intersect(left, right))
    n_union = size(array_union(left, right))
    return when(left == right, 1.0).otherwise(try_divide(n_intersection, n_union))


def to_hex(fingerprint: Column) -> Column:
    return lower(
        array_join(
            transform(fingerprint, lambda h: lpad(F.hex(h), _HEX_DIGITS, "0")), ""
        )
    )


def from_hex(hex_string: Column) -> Column:
    hashes = regexp_extract_all(hex_string, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hashes, lambda h: conv(h, 16, 10).cast("long"))


def with_fingerprints(
    docs: DataFrame,
    sketch: ScaledSketch = ScaledSketch(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint column computed over the full text, without truncation.

    Texts without words, including NULL and empty ones, get an empty fingerprint. Rows are not deduplicated. Other
    columns pass through, except that an existing `output_col` is overwritten. Empty input returns no rows.
    """
    return repartition_small_input(docs).withColumn(
        output_col, sketch.of(text_or_empty(text_col))
    )


def merge_fingerprints(
    docs: DataFrame,
    by: Sequence[str] = (),
    sketch: ScaledSketch = ScaledSketch(),
    fingerprint_col: str = "fingerprint",
) -> DataFrame:
    """Union the sampled hashes per group, or globally, as one (*by, hash) row per hash, since a union may be huge.

    NULL is a valid group key, and duplicate rows do not affect the result.
    """
    return docs.select(
        *idents(by), explode(sketch.sample(col(ident(fingerprint_col)))).alias("hash")
    ).distinct()


def estimate_containment(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Return each query group's `n_hashes` and `containment` in `reference`. Both inputs come from `merge_fingerprints`."""
    joined = join_lookup(
        queries, reference.select("hash", lit(1).alias("_is_held")).distinct(), ["hash"]
    )
    grouped = joined.groupBy(
        *idents(name for name in queries.columns if name != "hash")
    )
    containment = try_divide(count("_is_held"), count("*"))
    return grouped.agg(count("*").alias("n_hashes"), containment.alias("containment"))
