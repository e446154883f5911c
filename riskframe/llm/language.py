"""Bayesian language identification that combines a document's text with its source metadata.

    P(language | all evidence)  ~  P(text | language) * P(declared tag | language) * P(language | host)

The text likelihood comes from a character trigram model. The other two factors are estimated from the corpus by
aggregating the documents' text-only posteriors. Priors are smoothed hierarchically: host towards domain, domain
towards top-level domain (TLD), and TLD towards the corpus distribution and the language of the TLD's country. The
text likelihood dominates for long texts; the metadata decides short or ambiguous ones.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    element_at,
    greatest,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    trim,
    try_divide,
    when,
    zip_with,
)

from riskframe.functions.sql import idents
from riskframe.llm.arrays import mix64, lengths_to_offsets, row_sums, to_lists
from riskframe.llm.sampling import balanced_sample
from riskframe.llm.tasks import with_arrow_columns, text_or_empty, iter_text_slices
from riskframe.llm.words import SPACE, fold
from riskframe.operators.joins import join_lookup
from riskframe.session import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs with a single dominant language.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "uk": "en",
}

_N_BUCKETS = 2**17
_MIN_UNSEEN_SHARE = 0.01
# Prior weight given to a declared tag or country-code TLD before its reliability is estimated from the corpus.
_HINT_CONFIDENCE = 0.8

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$"
)
_SUFFIX_PATTERN = r"\.([a-z][^.]*)$"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)
_BOILERPLATE_PATTERN = "(?is)" + "|".join(
    [
        # As in a browser, unclosed comments, scripts and styles extend to the end of the page.
        r"<!--.*?(?:-->|\z)",
        r"<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)",
        # If one of these elements is not closed before the next of the same type, only its tag is stripped.
        r"<(nav|footer|aside)(?=[\s/>])(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>",
        r"<[^<>]*>",
        r"&#?\w+;",
    ]
)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, as values and offsets."""
    folded = fold(texts.to_pylist(), "LM")
    code_points = np.insert(folded.points, 0, SPACE).astype(np.int64)
    letter_indices = np.flatnonzero(folded.points != SPACE)
    trigrams = (code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:])[
        letter_indices
    ]
    return mix64(trigrams).view(np.int64) & (_N_BUCKETS - 1), np.searchsorted(
        letter_indices, folded.offsets
    )


@dataclass(frozen=True)
class TrigramModel:
    """Per-language trigram log-odds relative to `UNDETERMINED`, which has a uniform trigram distribution."""

    languages: tuple[str, ...]
    log_odds: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        label_col="lang",
        text_col="text",
        max_rows: int = 5_000,
    ) -> "TrigramModel":
        """Fit the model on trigram counts from at most `max_rows` distinct rows. Unlabelled rows are ignored.

        The sample is balanced across languages so that even rare languages are represented.
        """
        label = _primary_subtag(text_or_empty(label_col))
        examples = labelled_df.select(
            label.alias("label"), text_or_empty(text_col).alias("text")
        )
        examples = examples.filter(~col("label").isin("", UNDETERMINED))
        label_counts = dict(
            examples.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(label_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"Column {label_col} holds more than {MAX_LANGUAGES} languages."
            )
        if not label_counts:
            return cls((), np.zeros((0, _N_BUCKETS), np.float32))
        sample = balanced_sample(
            examples, "label", label_counts, max_rows, octet_length("text")
        )

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for text_slice in iter_text_slices(batch["text"]):
                    buckets, offsets = _hash_trigrams(batch["text"][text_slice])
                    labels = batch["label"][text_slice].dictionary_encode()
                    label_indices = np.repeat(
                        labels.indices.to_numpy().astype(np.int64), np.diff(offsets)
                    )
                    keys, frequencies = np.unique(
                        label_indices * _N_BUCKETS + buckets, return_counts=True
                    )
                    label = labels.dictionary.take(keys // _N_BUCKETS)
                    yield pa.record_batch(
                        {"label": label, "bucket": keys % _N_BUCKETS, "n": frequencies}
                    )

        counts = sample.mapInArrow(count_trigrams, "label string, bucket long, n long")
        counts = counts.groupBy("label", "bucket").agg(F.sum("n").alias("n"))
        profiles = counts.groupBy("label").agg(
            collect_list(struct("bucket", "n")).alias("cells")
        )
        profiles = profiles.toArrow().sort_by("label")
        log_odds = np.zeros((len(profiles), _N_BUCKETS), np.float32)
        for row, bucket_counts in zip(log_odds, profiles["cells"]):
            buckets, frequencies = (
                column.to_numpy() for column in bucket_counts.values.flatten()
            )
            # Witten-Bell smoothing: estimate the unseen probability mass from the rate of new trigrams in the sample.
            unseen_mass = max(
                len(frequencies) / (len(frequencies) + frequencies.sum()),
                _MIN_UNSEEN_SHARE,
            )
            row[buckets] = (
                (1 - unseen_mass) * _N_BUCKETS * frequencies / frequencies.sum()
            )
            np.log(row + unseen_mass, out=row)
        return cls(tuple(profiles["label"].to_pylist()), log_odds)

    @property
    def outcomes(self) -> tuple[str, ...]:
        return (*self.languages, UNDETERMINED)

    def likelihoods(self, texts: pa.Array) -> list:
        """Return each text's letter count and its likelihood under every outcome, normalised to sum to 1."""
        buckets, offsets = _hash_trigrams(texts)
        # Divide by 3 because each letter appears in three overlapping trigrams.
        scores = [row_sums(row[buckets], offsets) / 3 for row in self.log_odds]
        scores = np.column_stack([*scores, np.zeros(len(texts))])
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        probs = odds / odds.sum(axis=1, keepdims=True)
        return [
            np.diff(offsets),
            to_lists(
                probs.ravel(), lengths_to_offsets([len(self.outcomes)] * len(texts))
            ),
        ]


def extract_text_and_language(
    pages: DataFrame,
    html_col: str = "html",
    text_col: str = "text",
    declared_col: str = "declared",
) -> DataFrame:
    """Add columns for each page's text, stripped of markup, navigation and footers, and its declared language.

    A NULL or empty page yields empty text and a NULL tag. Pages are processed independently and never truncated, and
    empty input returns no rows. Existing `text_col` and `declared_col` columns are overwritten; all other columns
    pass through.
    """
    html = text_or_empty(html_col)
    declared = coalesce(
        *(
            nullif(regexp_extract(html, pattern, 1), lit(""))
            for pattern in _DECLARED_LANGUAGE_PATTERNS
        )
    )
    return pages.withColumns(
        {
            text_col: regexp_replace(html, _BOILERPLATE_PATTERN, " "),
            declared_col: declared,
        }
    )


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    keep_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    address_col: str | None = None,
    declared_col: str | None = None,
    prior_strength: float = 5.0,
) -> DataFrame:
    """Return each row's `keep_cols` with the predicted `language`, its posterior `confidence`, and `text_language`.

    `text_language` is the text-only prediction. `address_col` may hold a URL, a host or any source name.
    `prior_strength` is the pseudo-count that each level of the address hierarchy assigns to its parent's prior.

    Text without letters, including NULL or empty text, is `UNDETERMINED` with confidence 0. Text that matches none of
    the model's languages is also `UNDETERMINED`, with its computed confidence. A NULL address or tag adds no evidence,
    and ties go to the language that sorts first. Texts are neither truncated nor shuffled. Duplicate rows are kept
    and each counts towards the priors. Columns outside `keep_cols` are dropped, and empty input returns no rows.
    """

    def optional_text_col(name: str | None) -> Column:
        return text_or_empty(name) if name else lit("")

    inputs = docs.select(
        struct(*idents(keep_cols)).alias("kept"),
        text_or_empty(text_col).alias("text"),
        regexp_extract(
            lower(trim(optional_text_col(address_col))), _HOST_PATTERN, 1
        ).alias("host"),
        regexp_extract(
            _primary_subtag(optional_text_col(declared_col)), "^[a-z]{2,3}$", 0
        ).alias("declared"),
    )
    evidence = with_arrow_columns(
        inputs, model.likelihoods, [col("text")], "n_letters long, vote array<double>"
    )
    evidence = checkpoint(evidence.drop("text"))

    priors = _GroupPriors(
        evidence.filter("n_letters > 0"), model.outcomes, prior_strength
    )
    joined = join_lookup(
        join_lookup(evidence, priors.by_host(), ["host"]), priors.by_tag(), ["declared"]
    )
    prior = coalesce(
        priors.smoothed("host_votes", "vote", col("domain_prior")), priors.corpus
    )
    tag_ratio = coalesce("tag_ratio", array_repeat(lit(1.0), len(model.outcomes)))
    joined = joined.withColumn(
        "joint",
        _multiply_elementwise(_multiply_elementwise(col("vote"), prior), tag_ratio),
    )

    def predict_language(scores_col: str) -> Column:
        position = array_position(col(scores_col), array_max(scores_col)).cast("int")
        return when(
            col("n_letters") > 0, element_at(lit(list(model.outcomes)), position)
        ).otherwise(UNDETERMINED)

    confidence = when(
        col("n_letters") > 0, array_max("joint") / _total(col("joint"))
    ).otherwise(0.0)
    result_cols = {
        "language": predict_language("joint"),
        "confidence": confidence,
        "text_language": predict_language("vote"),
    }
    passthrough_cols = (
        col("kept")[name].alias(name)
        for name in keep_cols
        if name.lower() not in result_cols
    )
    return joined.select(
        *passthrough_cols, *(column.alias(name) for name, column in result_cols.items())
    )


class _GroupPriors:
    """Language priors estimated per group of documents. A `vote` is an array with one probability per outcome."""

    def __init__(self, evidence: DataFrame, outcomes: Sequence[str], strength: float):
        self.voters = evidence
        self.outcomes = outcomes
        self.strength = strength
        totals = (
            np.array(
                self._tally(evidence, [], "vote", "corpus").first()["corpus_votes"][
                    "sums"
                ]
            )
            + 1
        )
        self.corpus = lit((totals / totals.sum()).tolist())

    def by_host(self) -> DataFrame:
        """Return each host's aggregated votes and its leave-one-out prior from its domain and TLD.

        Each host counts once in its domain and each domain once in its TLD, so large sites cannot dominate the prior.
        """
        hosts = self._tally(self.voters.filter("host != ''"), ["host"], "vote", "host")
        hosts = checkpoint(
            hosts.withColumn("domain", regexp_extract("host", _DOMAIN_PATTERN, 1))
        )
        domains = self._tally(hosts, ["domain"], "host_vote", "domain")
        domains = domains.withColumn(
            "suffix", regexp_extract("domain", _SUFFIX_PATTERN, 1)
        )
        domains = join_lookup(
            domains,
            self._tally(domains, ["suffix"], "domain_vote", "suffix"),
            ["suffix"],
        )

        country_language = create_map(*map(lit, chain(*SUFFIX_LANGUAGES.items())))[
            col("suffix")
        ]
        suffix_prior = self.smoothed(
            "suffix_votes", "domain_vote", self._hinted(country_language)
        )
        domain_prior = self.smoothed("domain_votes", "host_vote", suffix_prior)
        return join_lookup(hosts, domains, ["domain"]).select(
            "host", "host_votes", domain_prior.alias("domain_prior")
        )

    def by_tag(self) -> DataFrame:
        """Estimate P(tag | language) up to a constant. A template default used on every page becomes uninformative."""
        tags = self._tally(
            self.voters.filter("declared != ''"), ["declared"], "vote", "tag"
        )
        tag_posterior = self.smoothed("tag_votes", None, self._hinted(col("declared")))
        ratios = tags.select(
            "declared",
            zip_with(tag_posterior, self.corpus, lambda a, b: a / b).alias("tag_ratio"),
        )
        # Safe to broadcast: tags have at most three letters, so there are fewer than 20,000 rows.
        return broadcast(ratios)

    def smoothed(
        self, votes_col: str, own_vote_col: str | None, parent_prior: Column
    ) -> Column:
        """Return a group's vote distribution, excluding `own_vote_col` if given, smoothed towards `parent_prior`."""
        sums, n_votes = col(votes_col)["sums"], col(votes_col)["n"]
        if own_vote_col:
            sums = zip_with(
                sums,
                own_vote_col,
                lambda total, own_vote: greatest(total - own_vote, lit(0.0)),
            )
            n_votes = n_votes - 1
        return zip_with(
            sums,
            parent_prior,
            lambda total, prior: (total + self.strength * prior)
            / (n_votes + self.strength),
        )

    def _hinted(self, language: Column) -> Column:
        """Return the corpus distribution, biased towards `language` if it is a known outcome."""
        outcomes = lit(list(self.outcomes))
        one_hot = transform(outcomes, lambda outcome: (outcome == language).cast("int"))
        mixture = zip_with(
            self.corpus,
            one_hot,
            lambda prob, hint: (1 - _HINT_CONFIDENCE) * prob + _HINT_CONFIDENCE * hint,
        )
        return when(array_contains(outcomes, language), mixture).otherwise(self.corpus)

    def _tally(
        self, members: DataFrame, by: list[str], vote_col: str, level: str
    ) -> DataFrame:
        """Aggregate votes per group into `<level>_votes` (element-wise sums and count) and `<level>_vote` (mean)."""
        sums = array(
            *(
                coalesce(F.sum(col(vote_col)[i]), lit(0.0))
                for i in range(len(self.outcomes))
            )
        )
        votes = col(f"{level}_votes")
        groups = members.groupBy(*by).agg(
            struct(sums.alias("sums"), count("*").alias("n")).alias(f"{level}_votes")
        )
        mean = transform(votes["sums"], lambda total: try_divide(total, votes["n"]))
        return groups.withColumn(f"{level}_vote", mean)


def _primary_subtag(tag: Column) -> Column:
    """Return the lower-cased primary subtag of a language tag, e.g. `pt` for `pt-BR`."""
    return regexp_extract(lower(trim(tag)), "^[a-z]*", 0)


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)
