"""The test languages are synthetic; they use real language codes only so that language tags and TLD hints apply."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskframe.llm import language
from riskframe.llm.language import (
    UNDETERMINED,
    TrigramModel,
    identify_languages,
    extract_text_and_language,
)
from tests.helpers import collect_by_key
from tests.llm.samples import EDGE_CASE_ROWS, corpus, random_text

SYLLABLES = {
    "de": ("sch", "ung", "ei", "kö"),
    "en": ("the", "ing", "wh", "ly"),
    "fr": ("eau", "qué", "oi", "ment"),
}
# Equally frequent in all three languages.
SHARED_WORD = "pax"


def random_text_in_language(code, rng, n_words=30):
    return random_text(rng, n_words, syllables=SYLLABLES[code])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (code, f"{random_text_in_language(code, rng, 60)[:300]} {SHARED_WORD}")
        for code in [*SYLLABLES] * 30
    ]
    rows += [(None, "zzz"), ("de", None), ("und", "zzz")]
    return TrigramModel.fit(spark.createDataFrame(rows, "lang string, text string"))


def predict_languages(spark, model, rows):
    schema = "doc_id long, text string, url string, tag string"
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], schema)
    predictions = collect_by_key(
        identify_languages(docs, model, address_col="url", declared_col="tag"), "doc_id"
    )
    return [predictions[n] for n in range(len(rows))]


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    rng = random.Random(2)
    cases = [
        (SHARED_WORD, "https://www.alpha.com/a", None, "fr"),
        (SHARED_WORD, "HTTP://user@new.beta.com:80/", None, "de"),
        (SHARED_WORD, "https://unseen.fr", None, "fr"),
        (SHARED_WORD, None, "de-AT", "de"),
        (SHARED_WORD, None, None, "en"),
        (random_text_in_language("en", rng), "https://www.alpha.com/b", "de", "en"),
        ("это совсем другой язык", "https://www.alpha.com/c", "fr", UNDETERMINED),
    ]
    cases += [
        (random_text_in_language("fr", rng), "https://www.alpha.com", None, "fr")
        for _ in range(30)
    ]
    cases += [
        (random_text_in_language("de", rng), f"https://host{n}.beta.com", "de", "de")
        for n in range(30)
    ]
    cases += [
        (random_text_in_language("en", rng), f"https://site{n}.com", None, "en")
        for n in range(120)
    ]
    predictions = predict_languages(spark, model, [case[:3] for case in cases])
    assert [row.language for row in predictions] == [case[3] for case in cases]
    assert len({row.text_language for row in predictions[:5]}) == 1
    assert predictions[4].confidence < 0.8 < predictions[5].confidence <= 1


def test_uninformative_language_tag_is_ignored(spark, model):
    rng = random.Random(3)
    rows = [
        (random_text_in_language(code, rng), None, "fr")
        for code in ["en", "en", "de", "fr"] * 100
    ]
    tagged, untagged = predict_languages(
        spark, model, [(SHARED_WORD, None, "fr"), (SHARED_WORD, None, None), *rows]
    )[:2]
    assert tagged.language == untagged.language == "en"
    assert tagged.confidence == pytest.approx(untagged.confidence, abs=0.02)


def test_extracts_text_and_declared_language_from_html(spark):
    pages = [
        '<html class="x" LANG=pt-BR><script>var a = "</p>";</script><nav>menu</nav><p>um&nbsp;dois<!-- no --></p>',
        "<html><meta content='fr' http-equiv='Content-Language'>un<style>never closed",
        None,
    ]
    result = extract_text_and_language(
        spark.createDataFrame([[page] for page in pages], "html string")
    ).collect()
    assert [(row.text.split(), row.declared) for row in result] == [
        (["um", "dois"], "pt"),
        (["un"], "fr"),
        ([], None),
    ]


def test_preserves_text_after_unclosed_or_custom_elements(spark):
    pages = [
        "<nav-bar>a</nav-bar> b",
        "<nav>a <p>b",
        "<style-box>a</style-box><aside x>no</ASIDE >b",
        "",
    ]
    pages.append("<nav><footer>a " * 100_000 + "<nav>no</nav>b")
    pages = spark.createDataFrame(
        [[page, "kept"] for page in pages], "html string, text string"
    )
    result = extract_text_and_language(pages, text_col="content").collect()
    assert [row.content.split() for row in result] == [["a", "b"]] * 3 + [
        [],
        ["a"] * 100_000 + ["b"],
    ]
    assert {row.text for row in result} == {"kept"} and extract_text_and_language(
        pages.limit(0)
    ).count() == 0


def test_priors_and_posteriors_match_reference_implementation(spark, model):
    rng = random.Random(6)
    hosts = [
        (subdomain, domain, tld)
        for subdomain in "ab"
        for domain in "xyz"
        for tld in ("com", "fr")
    ]
    doc_hosts = [rng.choice(hosts) for _ in range(60)]
    texts = [
        rng.choice(
            [
                SHARED_WORD,
                "o",
                random_text_in_language(rng.choice([*SYLLABLES]), rng, 1)[:3],
            ]
        )
        for _ in doc_hosts
    ]
    tags = [rng.choice([None, "de", "xx"]) for _ in doc_hosts]
    likelihoods = np.array(model.likelihoods(pa.array(texts))[1].to_pylist())
    global_prior = (likelihoods.sum(axis=0) + 1) / (
        len(likelihoods) + len(model.outcomes)
    )

    def get_member_likelihoods(group):
        """Return per-document likelihoods for a host, or the mean likelihoods of each child group for a domain or TLD."""
        if len(group) == 3:
            return {
                doc_id: likelihoods[doc_id]
                for doc_id, host in enumerate(doc_hosts)
                if host == group
            }
        children = {
            host[-len(group) - 1 :]
            for host in doc_hosts
            if host[-len(group) :] == group
        }
        return {
            child: np.mean([*get_member_likelihoods(child).values()], axis=0)
            for child in children
        }

    def smooth(observations, base_prior):
        return (sum(observations) + 5 * base_prior) / (len(observations) + 5)

    def get_hint_prior(code):
        return (
            0.2 * global_prior + 0.8 * (np.array(model.outcomes) == code)
            if code in SYLLABLES
            else global_prior
        )

    predictions = predict_languages(
        spark, model, list(zip(texts, map(".".join, doc_hosts), tags))
    )
    for doc_id, (host, tag) in enumerate(zip(doc_hosts, tags)):
        prior = get_hint_prior(host[-1])
        for group, excluded in [(host[2:], host[1:]), (host[1:], host), (host, doc_id)]:
            prior = smooth(
                [
                    likelihood
                    for member, likelihood in get_member_likelihoods(group).items()
                    if member != excluded
                ],
                prior,
            )
        probs_given_tag = smooth(
            [
                likelihood
                for likelihood, doc_tag in zip(likelihoods, tags)
                if doc_tag == tag
            ],
            get_hint_prior(tag),
        )
        joint = (
            likelihoods[doc_id] * prior * (probs_given_tag / global_prior if tag else 1)
        )
        assert predictions[doc_id].language == model.outcomes[joint.argmax()]
        assert predictions[doc_id].confidence == pytest.approx(
            joint.max() / joint.sum()
        )


def test_fusion_outperforms_text_only_on_single_held_out_words(spark, small_data):
    docs = pd.read_parquet(f"{small_data}/documents.parquet").dropna()
    train, held_out = docs[docs.doc_id % 2 == 0], docs[docs.doc_id % 2 == 1]
    held_out = held_out[~held_out.text.isin(train.text)]
    rng = random.Random(7)
    codes = sorted(set(docs.lang))

    def add_label_noise(code):
        return code if rng.random() < 0.8 else rng.choice(codes)

    # Use single words, since two are almost always enough to identify these languages from text alone.
    # Hosts and tags are synthetic, and 20% of each are sampled independently of the language.
    rows = [
        (
            rng.choice(text.split()),
            f"site{codes.index(add_label_noise(code))}{rng.randrange(5)}.org",
            add_label_noise(code),
        )
        for text, code in zip(held_out.text, held_out.lang)
    ]
    predictions = predict_languages(
        spark, TrigramModel.fit(spark.createDataFrame(train)), rows
    )
    text_accuracy, fused_accuracy = (
        np.mean(held_out.lang == [row[column] for row in predictions])
        for column in ("text_language", "language")
    )
    print(
        f"accuracy on {len(rows)} texts: {text_accuracy:.3f} alone, {fused_accuracy:.3f} fused"
    )
    assert 1 - fused_accuracy < 0.6 * (1 - text_accuracy)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (6, random_text_in_language("de", random.Random(4), 200_000)),
        ],
        "language",
        "host",
        "vote",
    )
    predictions = identify_languages(
        docs, model, ["doc_id", "a.b", "language", "host"]
    ).collect()
    assert sorted(row.doc_id or 0 for row in predictions) == [0, 1, 2, 3, 4, 4, 4, 5, 6]
    assert {(row["a.b"], row.host) for row in predictions} == {("extra", "extra")}
    results = {row.doc_id: (row.language, row.confidence) for row in predictions}
    assert [results[n] for n in (1, 2, 3, 6)] == [(UNDETERMINED, 0)] * 3 + [("de", 1)]
    assert identify_languages(docs.limit(0), model).count() == 0


def test_returns_undetermined_without_labels_and_breaks_ties_alphabetically(spark):
    docs = spark.createDataFrame(
        [(1, "the same", "fr"), (2, "the same", "de")], ["doc_id", "text", "lang"]
    )
    for labelled, expected in [(docs.limit(0), UNDETERMINED), (docs, "de")]:
        assert {
            row.language
            for row in identify_languages(docs, TrigramModel.fit(labelled)).collect()
        } == {expected}


def test_learns_rare_language_from_downsampled_corpus(spark):
    rng = random.Random(5)
    rows = [
        (code, random_text_in_language(code, rng, 60))
        for code in ["en"] * 3000 + ["fr"] * 4
    ]
    model = TrigramModel.fit(
        spark.createDataFrame(rows, "lang string, text string"), max_rows=20
    )
    predictions = predict_languages(
        spark,
        model,
        [(random_text_in_language(code, rng), None, None) for code in ("en", "fr")],
    )
    assert [row.language for row in predictions] == ["en", "fr"]


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        TrigramModel.fit(
            spark.createDataFrame(
                [("de", "a"), ("fr", "b")], "lang string, text string"
            )
        )
