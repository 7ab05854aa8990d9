"""Tests for the quality classifier and URL filter, evaluated on held-out rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from marketmesh.llm.additive_model import AdditiveModel, BoostingParams
from marketmesh.llm.quality import QualityClassifier
from marketmesh.llm.urls import Rule, UrlModel, classify_urls
from tests.llm.corpus import documents, make_df, make_edge_case_corpus, generate_prose


def make_labels_df(spark, rows):
    return make_df(
        spark, rows, {"doc_id": pa.int64(), "quality": pa.int32()}, ["label", "text"]
    )


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(1).normal(size=(4_000, 4))
    features[:, 3] = 1
    labels = (features[:, 0] > 0) ^ (features[:, 2] > 0)
    models = [
        AdditiveModel.fit(features[:3_000], labels[:3_000], BoostingParams(pairs=n))
        for n in (0, 1)
    ]
    accuracies = [
        ((model.probabilities(features) > 0.5) == labels)[3_000:].mean()
        for model in models
    ]
    assert accuracies[0] < 0.6 and accuracies[1] > 0.95
    assert models[1].terms[-1].features == (0, 2)


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(10)
    # Synthetic low-quality text: symbols after every word, all caps, only numbers, a repeated line.
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: " ".join(str(rng.randrange(10**6)) for _ in text.split()),
        lambda text: "\n".join([text[:40]] * 20),
    ]
    labels = {doc_id: int(rng.random() < 0.75) for doc_id in range(900)}
    texts = {doc_id: generate_prose(rng, rng.randint(30, 200)) for doc_id in labels}
    rows = [
        (doc_id, text if labels[doc_id] else rng.choice(corruptions)(text))
        for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, rows + rows[:9], "score", "label", "features")
    label_rows = [
        *list(labels.items())[:600],
        (1, labels[1]),
        (2, None),
        (3, 7),
        (None, 1),
        (9_999, 0),
    ]
    return (
        docs_df,
        labels,
        QualityClassifier.fit(
            docs_df, make_labels_df(spark, label_rows), max_examples=500
        ),
    )


def test_predicts_quality_of_held_out_documents(trained):
    docs_df, labels, classifier = trained
    scores = classifier.scores(docs_df).collect()
    assert (
        np.mean(
            [
                (score >= 0.7) == labels[doc_id]
                for doc_id, score in scores
                if doc_id >= 600
            ]
        )
        > 0.98
    )
    filtered_df = classifier.keep(docs_df, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [
        doc_id for doc_id, score in scores if score >= 0.7
    ]
    assert any(" x " in name for name in classifier.influence())


def test_edge_case_texts_get_valid_probabilities(spark, trained):
    rows = [*make_edge_case_corpus(seed=11), (None, "no id")]
    scores = trained[2].scores(documents(spark, rows)).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in rows]
    assert all(0 <= row.score <= 1 for row in scores)
    score_by_text = {text: row.score for (_, text), row in zip(rows, scores)}
    assert score_by_text[None] == score_by_text[""]
    assert trained[2].scores(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "known, score", [([], 1), ([(1, 0)], 0), ([(1, 0), (1, 1), (2, 1)], 1)]
)
def test_single_class_labels_give_constant_score(spark, known, score):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    classifier = QualityClassifier.fit(docs_df, make_labels_df(spark, known))
    assert classifier.scores(docs_df).collect() == [(1, score), (2, score)]


def test_classifier_save_and_load_preserves_scores(spark, trained, tmp_path):
    docs_df, _, fitted = trained
    for i, classifier in enumerate(
        [fitted, QualityClassifier(AdditiveModel(np.inf, ()))]
    ):
        path = f"{tmp_path}/models/quality-{i}.json"
        classifier.save(spark, path)
        loaded = QualityClassifier.load(spark, path)
        assert loaded.scores(docs_df).collect() == classifier.scores(docs_df).collect()
    with pytest.raises(FileExistsError):
        fitted.save(spark, path)
    with pytest.raises(ValueError, match="other features"):
        UrlModel.load(spark, path)


def make_urls_df(spark, rows):
    columns = {"url": pa.string(), "blocked": pa.bool_()}
    return make_df(spark, rows, columns, ["host", "rule", "label"])


def test_url_model_generalises_to_unseen_hosts(spark):
    rng = random.Random(12)

    # Synthetic URLs under a reserved domain, with the predictive keyword in the host or the path.
    def make_example(blocked):
        keyword = rng.choice(
            ["casino", "pills", "jackpot"] if blocked else ["news", "école", "docs"]
        )
        name = "".join(rng.choices("abcdefgh", k=6))
        host, path_segment = rng.sample([f"{keyword}-{name}", name], 2)
        return (
            f"https://{host}.example.org/{path_segment}/{rng.randrange(999)}?q=casino",
            blocked,
        )

    rows = [make_example(rng.random() < 0.2) for _ in range(1_200)]
    model = UrlModel.fit(
        make_urls_df(spark, [*rows[:900], (None, True), ("x", None)]), max_examples=800
    )
    predictions = classify_urls(make_urls_df(spark, rows[900:]), model).collect()
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in predictions]) > 0.98
    )


@pytest.mark.parametrize("count", [0, 2])
def test_url_model_save_and_load_preserves_weights(spark, tmp_path, count):
    # Synthetic URLs under a reserved domain.
    rows = [("http://casino.example.org/win", True), ("http://example.org/docs", False)]
    model = UrlModel.fit(make_urls_df(spark, rows[:count]))
    path = (tmp_path / "urls.json").as_uri()
    model.save(spark, path)
    loaded = UrlModel.load(spark, path)
    assert loaded.intercept == model.intercept and np.array_equal(
        loaded.weights, model.weights
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/")]
    rules += [Rule("allow", "a.org", "/"), Rule("block", "org", "/x/")]
    # Synthetic URLs, some deliberately malformed.
    expected = [
        (
            "http://WWW.Example.NET/en/A?b#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?u=http://b.net/", "example.net", "", None, "allow"),
        ("://net/\n" + "x" * 100_000, "net", "/\n" + "x" * 100_000, "net/", "block"),
        ("ftp://É.planet:21/#/", "É.planet:21", "/", None, "allow"),
        ("http://a.org/x/", "a.org", "/x/", "org/x/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    model = UrlModel.fit(make_urls_df(spark, []))
    classified_df = classify_urls(
        make_urls_df(spark, [(row[0], None) for row in expected]), model, rules
    )
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == expected
    )
    assert classify_urls(make_urls_df(spark, []), model, rules).collect() == []
