"""Detect credentials in text using only Spark SQL functions. Only very small inputs are shuffled, to use all cores.

Three regex patterns match secrets with a recognisable format. Keys without a known prefix are detected by randomness:

1. Each long token is assigned the narrowest encoding whose alphabet contains all of its characters.
2. Randomness tests compare it with uniform samples from that alphabet: chi-squared tests on symbols and on symbol
   classes, a runs test, and a serial-correlation test. Their squared z-scores are summed into one statistic.
3. Passing these tests is weak evidence for a short token, so the same statistic is also tested against the opposite
   hypothesis: that the token is an ordinary identifier, whose deviation grows with its length. The Benjamini-Hochberg
   procedure over these p-values controls the false discovery rate within each document.
"""

from dataclasses import dataclass
from math import pi, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_max,
    array_repeat,
    cbrt,
    coalesce,
    concat,
    element_at,
    greatest,
    instr,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from riskframe.llm.tasks import let, text_or_empty
from riskframe.session import repartition_small_input

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_KEY_PATTERN = "[0-9a-f]{24,}"

# Alphabets of the supported key encodings, narrowest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
# Pooled bins, whose expected counts are large enough to distinguish language from random data in twenty characters.
_SYMBOL_CLASSES = ("[^A-Za-z]", "[A-Z]", "[aeinorst]", "[a-z&&[^aeinorst]]")
_WORD_OR_NUMBER_PATTERN = "^(?:[A-Z]?[a-z/_+-]+|[A-Z/_+-]+|[0-9/_+-]+)$"


@dataclass(frozen=True)
class RandomnessTestConfig:
    """Thresholds for classifying a token as a random key.

    `significance` is the fraction of true keys that the tests may reject. `ordinary_deviation` is the assumed minimum
    per-character contribution of an ordinary identifier to the test statistic.
    """

    min_chars: int = 20
    significance: float = 0.001
    false_discovery_rate: float = 0.05
    ordinary_deviation: float = 1.0


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    config: RandomnessTestConfig = RandomnessTestConfig(),
) -> DataFrame:
    """Add a `secrets` column: an array of (start, end, kind, by_pattern), sorted by start, then `SECRET_KINDS` order.

    Offsets are in code points and the end is exclusive. Spans of the same kind never overlap, but spans of different
    kinds may. NULL or empty text yields an empty array, and long texts are never truncated. Rows are processed
    independently, including duplicates. An existing `secrets` column is overwritten and other columns are preserved.
    An empty DataFrame yields no rows.
    """
    return repartition_small_input(docs).withColumn(
        "secrets", secret_spans(text_col, config)
    )


def secret_spans(
    text_col: str = "text", config: RandomnessTestConfig = RandomnessTestConfig()
) -> Column:
    """Return the `secrets` array of `find_secrets` as a column expression."""
    return let(text_or_empty(text_col), lambda text: _find_spans(text, config))


def run_randomness_tests(
    token: Column, config: RandomnessTestConfig = RandomnessTestConfig()
) -> Column:
    """Test a token for randomness and return a struct of its encoding, four z-scores, `p_random` and `p_ordinary`."""
    encoding_matches = (
        when(translate(token, alphabet, "") == "", lit([name, alphabet]))
        for name, alphabet in ENCODINGS.items()
    )

    def compute_z_scores(encoding: Column) -> Column:
        name, alphabet = encoding[0], encoding[1]
        mean = (length(alphabet) + 1) / 2
        stddev = F.sqrt((length(alphabet) ** 2 - 1) / 12)
        scores = transform(
            _split_chars(token), lambda char: (instr(alphabet, char) - mean) / stddev
        )
        products = let(
            scores,
            lambda values: zip_with(
                _drop_last(values), _drop_first(values), lambda a, b: a * b
            ),
        )
        return let(
            products,
            lambda lag_products: struct(
                name.alias("encoding"),
                _symbol_uniformity(token, alphabet).alias("z_symbols"),
                _class_uniformity(token, alphabet).alias("z_classes"),
                _runs_test(lag_products).alias("z_runs"),
                _serial_correlation(lag_products).alias("z_serial"),
            ),
        )

    def with_p_values(result: Column) -> Column:
        # The two chi-squared tests are one-sided, so each contributes half a degree of freedom.
        clipped_z_scores = [
            greatest(result[name], lit(0.0)) for name in ("z_symbols", "z_classes")
        ]
        statistic = sum(
            z * z for z in [*clipped_z_scores, result["z_runs"], result["z_serial"]]
        )
        # The square root of a non-central chi-squared variable is approximately normal with variance 1.
        expected_root = F.sqrt(config.ordinary_deviation * length(token) + 2)
        result = result.withField(
            "p_random", _normal_upper_tail(_chi_squared_to_z_score(statistic, lit(3)))
        )
        return result.withField(
            "p_ordinary", _normal_upper_tail(expected_root - F.sqrt(statistic))
        )

    return let(let(coalesce(*encoding_matches), compute_z_scores), with_p_values)


def _find_spans(text: Column, config: RandomnessTestConfig) -> Column:
    def has_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_CHARS
        )

    def label_matches(kind: str, matches: Column) -> Column:
        rank = lit(SECRET_KINDS.index(kind)).alias("rank")
        by_pattern = lit(kind in PATTERN_KINDS).alias("by_pattern")
        return transform(
            matches,
            lambda match: struct(
                match["start"].alias("start"),
                rank,
                match["end"].alias("end"),
                lit(kind).alias("kind"),
                by_pattern,
            ),
        )

    spans = concat(
        label_matches(
            "assign", F.filter(_find_matches(text, _ASSIGNMENT_PATTERN), has_min_length)
        ),
        label_matches("access", _find_matches(text, _ACCESS_KEY_PATTERN)),
        label_matches("hex", _find_matches(text, _HEX_KEY_PATTERN)),
        label_matches("random", _find_random_tokens(text, config)),
    )
    return transform(sort_array(spans), lambda span: span.dropFields("rank"))


def _find_random_tokens(text: Column, config: RandomnessTestConfig) -> Column:
    def score_token(token: Column) -> Column:
        p_value = let(
            run_randomness_tests(token["value"], config),
            lambda result: when(
                result["p_random"] >= config.significance, result["p_ordinary"]
            ).otherwise(1.0),
        )
        return struct(
            p_value.alias("p"), token["start"].alias("start"), token["end"].alias("end")
        )

    def apply_benjamini_hochberg(ranked: Column) -> Column:
        step = config.false_discovery_rate / size(ranked)
        passing_ranks = transform(
            ranked,
            lambda token, index: when(token["p"] <= (index + 1) * step, index + 1),
        )
        return F.slice(ranked, 1, coalesce(array_max(passing_ranks), lit(0)))

    tokens = _find_matches(text, f"[A-Za-z0-9+/_-]{{{max(config.min_chars, 2)},}}")
    candidates = F.filter(
        tokens, lambda token: ~token["value"].rlike(_WORD_OR_NUMBER_PATTERN)
    )
    return let(sort_array(transform(candidates, score_token)), apply_benjamini_hochberg)


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    counts = transform(
        _split_chars(alphabet),
        lambda char: octet_length(token) - octet_length(replace(token, char)),
    )
    return _chi_squared(
        counts, array_repeat(length(token) / length(alphabet), length(alphabet))
    )


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    def count_by_class(text: Column) -> Column:
        return F.array(
            *(regexp_count(text, lit(pattern)) for pattern in _SYMBOL_CLASSES)
        )

    expected = transform(
        count_by_class(alphabet),
        lambda n_symbols: n_symbols / length(alphabet) * octet_length(token),
    )
    return let(
        expected,
        lambda expected_counts: _chi_squared(count_by_class(token), expected_counts),
    )


def _chi_squared(observed: Column, expected: Column) -> Column:
    """Return Pearson's chi-squared statistic as a z-score, ignoring bins with an expected count of zero."""
    terms = zip_with(
        observed, expected, lambda obs, exp: when(exp > 0, (obs - exp) ** 2 / exp)
    )
    return let(
        array_compact(terms),
        lambda values: _chi_squared_to_z_score(_array_sum(values), size(values) - 1),
    )


def _runs_test(lag_products: Column) -> Column:
    """Return the runs test z-score. A run above or below the alphabet midpoint ends at each step with probability 0.5."""
    n_pairs = size(lag_products)
    n_sign_changes = size(F.filter(lag_products, lambda product: product < 0))
    return (n_sign_changes - n_pairs / 2) / F.sqrt(n_pairs / 4)


def _serial_correlation(lag_products: Column) -> Column:
    return _array_sum(lag_products) / F.sqrt(size(lag_products))


def _chi_squared_to_z_score(chi_squared: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return (cbrt(chi_squared / dof) - 1 + variance) / F.sqrt(variance)


def _normal_upper_tail(z_score: Column) -> Column:
    """Approximate P(Z > z_score) for a standard normal Z, using formula 26.2.16 of Abramowitz and Stegun."""

    def compute_upper_tail(z: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(z))
        tail_prob = (
            F.exp(-z * z / 2)
            / sqrt(2 * pi)
            * t
            * (0.4361836 + t * (-0.1201676 + t * 0.9372980))
        )
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, compute_upper_tail)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (start, end, value), deriving offsets from the gaps between them."""

    def with_offsets(values: Column) -> Column:
        gaps = _drop_last(split(text, pattern))
        ends = _cumulative_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        return zip_with(
            values,
            when(size(values) > 0, ends).otherwise(F.array()),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), with_offsets)


def _cumulative_sums(numbers: Column, block_size: int = 256) -> Column:
    """Compute cumulative sums one block at a time, because each append copies the whole array."""

    def append_sum(sums: Column, number: Column) -> Column:
        return array_append(sums, element_at(sums, -1) + number)

    def accumulate_blocks(values: Column) -> Column:
        def append_block(sums: Column, start: Column) -> Column:
            block_sums = aggregate(
                F.slice(values, start, block_size), F.slice(sums, -1, 1), append_sum
            )
            return concat(_drop_last(sums), block_sums)

        block_starts = sequence(lit(1), size(values), lit(block_size))
        return aggregate(block_starts, F.array(lit(0)), append_block, _drop_first)

    return let(numbers, accumulate_blocks)


def _split_chars(text: Column) -> Column:
    return split(text, "")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def _drop_first(items: Column) -> Column:
    return let(items, lambda array: F.slice(array, 2, size(array)))


def _drop_last(items: Column) -> Column:
    return let(items, lambda array: F.slice(array, 1, size(array) - 1))
