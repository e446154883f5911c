"""Small test corpora. All texts are synthetic."""

import random

# Rows that every operator must handle: NULLs, blank text, a duplicate row, a duplicate ID, and non-ASCII characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "said twice over"),
    (4, "said twice over"),
    (4, "the same id again"),
    (None, "no id at all"),
    (
        5,
        "Ünïcödé 日本語 \N{GRINNING FACE} e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}İ\x00 it's <|endoftext|>",
    ),
]


def corpus(spark, rows, *conflicting_columns):
    """Create documents from (doc_id, text) rows, adding `conflicting_columns` and a column whose name needs quoting."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in ("a.b", *conflicting_columns))
    )


def numbered(spark, texts):
    return corpus(spark, list(enumerate(texts)))


def words(
    rng: random.Random,
    n_words,
    syllables=("ka", "lo", "mi", "nu", "per", "sta", "the", "ving", "zo"),
):
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words, **options):
    return " ".join(words(rng, n_words, **options))
