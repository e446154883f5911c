"""All credentials in this module are synthetic test data."""

import math
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import NormalDist, pstdev

import pytest
from pyspark.sql.functions import col, lit

from riskframe.llm.secrets import (
    ENCODINGS,
    PATTERN_KINDS,
    find_secrets,
    run_randomness_tests,
)
from tests.helpers import collect_by_key, get_executed_plan
from tests.llm.samples import EDGE_CASE_ROWS, corpus, numbered

REFERENCE_RULES = {
    "assign": (
        r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}

IDENTIFIERS = """
    getUserAccountBalanceById DEFAULT_CONNECTION_TIMEOUT_MS src/main/java/org/example/Main internationalization
    AbstractSingletonProxyFactoryBean annual-report-2024-final-v2 test_read_utf8_with_bom_2 123456789012345678901234
    0123456789abcdefghijklmnopqrstuv aB3aB3aB3aB3aB3aB3aB3aB3aB3 Donaudampfschifffahrtsgesellschaft
""".split()


def plain_spans(text):
    matches = [
        (match.start(), PATTERN_KINDS.index(kind), match.end(), kind)
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def detect_random_secrets(spark, texts):
    rows_by_id = collect_by_key(find_secrets(numbered(spark, texts)), "doc_id")
    return [
        [text[s.start : s.end] for s in rows_by_id[i].secrets if s.kind == "random"]
        for i, text in enumerate(texts)
    ]


def test_pattern_spans_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "abc",
        "0123456789ab",
        "AKIA",
        "QX7Z4MPL",
        "𝒳é",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        "token=token: abcdefgh",
        "ſecret=abcdefgh",
        "𝒳 token=abcdef " * 3000,
        "f" * 200_000,
    ]
    rows_by_id = collect_by_key(find_secrets(numbered(spark, texts)), "doc_id")
    assert {span.kind for row in rows_by_id.values() for span in row.secrets} >= set(
        PATTERN_KINDS
    )
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in rows_by_id[doc_id].secrets if span.by_pattern
        ] == plain_spans(text)


def test_detects_standalone_keys_and_ignores_identifiers(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ENCODINGS.values()
        for n in [24, 32, 64, 400] * 8
    ]
    detected = detect_random_secrets(
        spark, [f"é see {key}, then" for key in keys] + IDENTIFIERS
    )
    assert sum(spans == [key] for key, spans in zip(keys, detected)) >= 0.97 * len(keys)
    assert detected[len(keys) :] == [[]] * len(IDENTIFIERS)


def test_detects_only_long_key_among_many_ordinary_tokens(spark):
    short_key = "q7Zk2XwP9aLm4TcV8hRb"
    long_key = "".join(random.Random(3).choices(ENCODINGS["base62"], k=64))
    filler = " getUserAccountBalanceById" * 3000
    assert detect_random_secrets(
        spark, [f"{short_key} {long_key}", f"{short_key} {long_key}{filler}"]
    ) == [[short_key, long_key], [long_key]]


def test_randomness_statistics_match_reference_formulas(spark):
    token = "00112233445566ffeeddaa90"
    alphabet = ENCODINGS["hex"]
    report = spark.range(1).select(run_randomness_tests(lit(token))).first()[0]
    scores = [(alphabet.index(char) - 7.5) / math.sqrt(255 / 12) for char in token]
    chi_squared = sum((Counter(token)[char] - 1.5) ** 2 / 1.5 for char in alphabet)
    assert report.encoding == "hex"
    assert report.z_symbols == pytest.approx(
        ((chi_squared / 15) ** (1 / 3) - 1 + 2 / 135) / math.sqrt(2 / 135)
    )
    assert report.z_runs == pytest.approx(
        (sum(a * b < 0 for a, b in pairwise(scores)) - 11.5) / math.sqrt(23 / 4)
    )
    assert report.z_serial == pytest.approx(
        sum(a * b for a, b in pairwise(scores)) / math.sqrt(23)
    )
    assert report.p_random < 0.001


def plain_p_values(token):
    """Compute reference values of `z_classes`, `p_random` and `p_ordinary` from their definitions."""
    alphabet = next(
        candidate for candidate in ENCODINGS.values() if set(token) <= set(candidate)
    )

    def chi_squared_to_z(chi_squared, dof):
        return ((chi_squared / dof) ** (1 / 3) - 1 + 2 / (9 * dof)) / math.sqrt(
            2 / (9 * dof)
        )

    def compute_uniformity_z(categorize):
        observed = Counter(map(categorize, token))
        expected = {
            category: n * len(token) / len(alphabet)
            for category, n in Counter(map(categorize, alphabet)).items()
        }
        return chi_squared_to_z(
            sum((observed[category] - n) ** 2 / n for category, n in expected.items()),
            len(expected) - 1,
        )

    z_classes = compute_uniformity_z(
        lambda char: (char.isalpha(), char.isupper(), char in "aeinorst")
    )
    index_dist = NormalDist((len(alphabet) - 1) / 2, pstdev(range(len(alphabet))))
    scores = [index_dist.zscore(alphabet.index(char)) for char in token]
    products = [a * b for a, b in pairwise(scores)]
    statistic = max(compute_uniformity_z(str), 0) ** 2 + max(z_classes, 0) ** 2
    statistic += (
        sum(1 if product < 0 else -1 for product in products) ** 2 + sum(products) ** 2
    ) / len(products)
    p_ordinary = NormalDist().cdf(math.sqrt(statistic) - math.sqrt(len(token) + 2))
    return z_classes, NormalDist().cdf(-chi_squared_to_z(statistic, 3)), p_ordinary


def test_p_values_and_benjamini_hochberg_discoveries_match_reference(spark):
    rng = random.Random(4)
    alphabets = [ENCODINGS[name] for name in ("hex", "base36", "base62", "base64url")]
    tokens = [
        "a1" + "".join(rng.choices(rng.choice(alphabets), k=rng.randint(18, 22)))
        for _ in range(300)
    ]
    reports = (
        numbered(spark, tokens).select(run_randomness_tests(col("text"))).collect()
    )
    for token, (report,) in zip(tokens, reports):
        assert (report.z_classes, report.p_random, report.p_ordinary) == pytest.approx(
            plain_p_values(token), abs=2e-5
        )

    def apply_benjamini_hochberg(doc_tokens):
        p_values = [
            p_ordinary if p_random >= 0.001 else 1
            for _, p_random, p_ordinary in map(plain_p_values, doc_tokens)
        ]
        cutoff = max(
            (
                p
                for rank, p in enumerate(sorted(p_values), 1)
                if p <= 0.05 * rank / len(doc_tokens)
            ),
            default=-1,
        )
        return [token for token, p in zip(doc_tokens, p_values) if p <= cutoff]

    tokenized_docs = [
        tokens[start : start + 6] + IDENTIFIERS[:1] * (start // 6)
        for start in range(0, 300, 6)
    ]
    expected = list(map(apply_benjamini_hochberg, tokenized_docs))
    assert (
        detect_random_secrets(spark, list(map(" ".join, tokenized_docs))) == expected
        and 100 < sum(map(len, expected)) < 290
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = corpus(spark, EDGE_CASE_ROWS, "secrets", "start", "value")
    result_df = find_secrets(docs)
    assert result_df.columns == docs.columns
    assert [(row.doc_id, row.text, row.secrets) for row in result_df.collect()] == [
        (*row, []) for row in EDGE_CASE_ROWS
    ]
    assert find_secrets(docs.limit(0)).count() == 0


def test_plan_has_no_python_udf_or_shuffle(spark, tmp_path, split_every):
    spark.range(2000, numPartitions=1).selectExpr(
        "sha(string(id)) AS text"
    ).write.parquet(str(tmp_path / "one_file"))
    split_every(1000)
    plan = get_executed_plan(
        find_secrets(spark.read.parquet(str(tmp_path / "one_file")))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
