"""Toxicity scoring with a factorization machine over hashed terms.

A linear model cannot capture interactions, such as an insult being worse next to a group mention or harmless in a
quotation, but pairwise factors can. A text's terms are its distinct words and their prefixes, which approximate stems.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from riskframe.functions.sql import ident
from riskframe.llm.arrays import distinct_per_row, from_binaries, to_binaries
from riskframe.llm.factorization import FactorizationMachine, TrainingSettings
from riskframe.llm.sampling import bounded_sample
from riskframe.llm.tasks import with_arrow_columns, text_or_empty
from riskframe.llm.words import SPACE, fold, hash_spans
from riskframe.session import checkpoint

N_TERM_BUCKETS = 2**21
_STEM_LENGTHS = (4, 6)


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of each text's terms, as (values, offsets)."""
    normalised = fold(texts.to_pylist())
    # Include the trailing space to distinguish a whole word from the prefix of a longer one.
    ends = np.flatnonzero(normalised.points == SPACE) + 1
    lengths = np.diff(ends, prepend=0)
    term_lengths = [
        lengths,
        *(np.minimum(lengths, stem_length) for stem_length in _STEM_LENGTHS),
    ]
    hashes = np.column_stack(
        [
            hash_spans(normalised.points, ends - lengths, n_chars)
            for n_chars in term_lengths
        ]
    )
    buckets = (hashes.ravel() & np.uint64(N_TERM_BUCKETS - 1)).astype(np.int32)
    return distinct_per_row(
        buckets, len(term_lengths) * np.searchsorted(ends - lengths, normalised.offsets)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 20_000,
    max_text_bytes: int = 64 * 2**20,
    training: TrainingSettings = TrainingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> FactorizationMachine:
    """Fit a model on a sample of documents labelled 0 or 1, capped at `max_rows` rows and `max_text_bytes` of text.

    Rows with NULL ids or other labels, including NULL, are dropped. Conflicting labels for an id resolve to 1. If the
    sample lacks either class, the model predicts the smoothed positive rate for every text (1/3 for an empty sample).
    """
    labels = labels.select(
        col(ident(id_col)).alias("id"), col(ident(label_col)).cast("int").alias("label")
    )
    labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        col(ident(id_col)).alias("id"), text_or_empty(text_col).alias("text")
    )
    train_df = checkpoint(
        texts.join(broadcast(bounded_sample(labels, ["id"], max_rows)), "id")
    )
    train_df = bounded_sample(
        train_df, ["id"], max_rows, octet_length("text"), max_text_bytes
    )
    train_df = with_arrow_columns(
        train_df,
        lambda texts: [to_binaries(*hash_terms(texts))],
        [col("text")],
        "terms binary",
    )
    sample = (
        train_df.select("id", "terms", "label")
        .toArrow()
        .sort_by([("id", "ascending"), ("terms", "ascending")])
    )
    terms, offsets = from_binaries(sample["terms"], np.int32)
    return FactorizationMachine.fit(
        terms, offsets, sample["label"].to_numpy(), N_TERM_BUCKETS, training
    )


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, text_col: str = "text"
) -> DataFrame:
    """Add or replace the `score` column with the probability that the text is toxic.

    The score depends only on the text, which is never truncated, so identical texts get identical scores. NULL or empty
    texts are scored from the model's bias alone. Other columns pass through, and an empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.probabilities(*hash_terms(texts))]

    return with_arrow_columns(
        docs, score_batch, [text_or_empty(text_col)], "score double"
    )
