import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod

from marketmesh.llm import language_model
from marketmesh.llm.language_model import expectation_maximisation, fit_corpus
from tests.llm.corpus import documents, make_edge_case_corpus, split_words

ORDER = 3


def extract_ngrams(text):
    tokens = [0] * (ORDER - 1) + split_words(text) + [1]
    return [tuple(tokens[i : i + ORDER]) for i in range(len(tokens) - ORDER + 1)]


def count_ngrams(texts):
    ngrams = [
        full_ngram[-n:]
        for text in texts
        for full_ngram in extract_ngrams(text)
        for n in range(1, ORDER + 1)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def estimate_probabilities(
    full_ngram, counts, mixture, excluded_counts=(Counter(), Counter())
):
    """Yield (bucket, MLE, lower-order probability, interpolated probability) for each order."""
    lower_order_prob = 1 / (mixture.vocabulary_size + 1)
    for n, weights in enumerate(mixture.weights, 1):
        ngram = full_ngram[-n:]
        context_count = counts[1][ngram[:-1]] - excluded_counts[1][ngram[:-1]]
        mle = (counts[0][ngram] - excluded_counts[0][ngram]) / max(context_count, 1)
        bucket = context_count.bit_length() if n > 1 else min(context_count, 1)
        interpolated_prob = (
            weights[bucket] * mle + (1 - weights[bucket]) * lower_order_prob
        )
        yield bucket, mle, lower_order_prob, interpolated_prob
        lower_order_prob = interpolated_prob


@pytest.fixture(scope="module")
def fitted(spark):
    rng = random.Random(2)
    phrases = [
        "the cat sat down",
        "the dog ran off",
        "a cat ran up",
        "a bird sat still",
    ]
    rows = [(1000 + i, " ".join(rng.choices(phrases, k=20))) for i in range(40)]
    rows += [*make_edge_case_corpus(seed=1), (None, "a text without an id")]
    docs_df = documents(spark, rows, "block", "is_training", "score", "held_out")
    model = fit_corpus(docs_df, held_out=pmod("doc_id", lit(5)) == 2, order=ORDER)
    train_texts = [text for doc_id, text in rows if (doc_id or 0) % 5 != 2]
    return rows, train_texts, model.mixture, model.scores().collect()


def test_scores_match_reference_model(fitted):
    rows, train_texts, mixture, scores = fitted
    counts = count_ngrams(train_texts)
    texts = dict(rows)
    token_count = counts[1][()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts[0])
    assert (mixture.train_tokens, mixture.vocabulary_size) == (token_count, vocab_size)
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        ngrams = extract_ngrams(texts[row.doc_id])
        unigram_counts = [counts[0][ngram[-1:]] for ngram in ngrams]
        assert row.held_out == ((row.doc_id or 0) % 5 == 2)
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            np.count_nonzero(unigram_counts),
        )
        assert row.train_tokens == token_count
        base_score = sum(
            log10((count + 1) / (token_count + vocab_size + 1))
            for count in unigram_counts
        )
        score = sum(
            log10(list(estimate_probabilities(ngram, counts, mixture))[-1][-1])
            for ngram in ngrams
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )


def test_weights_match_leave_one_document_out_estimates(fitted):
    _, train_texts, mixture, _ = fitted
    counts = count_ngrams(train_texts)
    events = [
        list(estimate_probabilities(ngram, counts, mixture, doc_counts))
        for text in train_texts
        for doc_counts in [count_ngrams([text])]
        for ngram in extract_ngrams(text)
    ]
    for weights, order_events in zip(mixture.weights, np.swapaxes(events, 0, 1)):
        buckets, mle, lower_order_prob, _ = order_events[order_events[:, 0] > 0].T
        expected = expectation_maximisation(
            buckets.astype(int), mle / lower_order_prob, buckets > 0
        )
        assert weights == pytest.approx(expected, abs=0.02)


def test_expectation_maximisation_finds_maximum_likelihood_weight():
    # The likelihood (1 + 2w)^3 (1 - w) peaks at w = 5/8.
    weights = expectation_maximisation(
        np.array([4, 4]), np.array([3, 0]), np.array([3e6, 1e6])
    )
    assert weights[0] == 0 and weights[1:] == pytest.approx(5 / 8, abs=1e-4)


def test_context_improves_held_out_scores(fitted):
    phrase_rows = [row for row in fitted[3] if row.held_out and row.doc_id >= 1000]
    assert phrase_rows and all(
        row.base_score / 4 < row.score < 0 for row in phrase_rows
    )


def test_hashes_differing_only_in_low_bits_are_grouped_separately():
    grouped = language_model._GroupedHashes(np.array([3, 1, 3, 2, 1, 2**63], np.uint64))
    assert grouped.distinct.tolist() == [1, 2, 3, 2**63]
    assert grouped.spread(grouped.sums(np.ones(6, int))).tolist() == [2, 2, 2, 1, 2, 1]


def test_empty_training_set(spark):
    assert (
        fit_corpus(documents(spark, []), lit(False), order=1).scores().collect() == []
    )
    (row,) = (
        fit_corpus(documents(spark, [(1, "a b")]), lit(True), order=2)
        .scores()
        .collect()
    )
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
