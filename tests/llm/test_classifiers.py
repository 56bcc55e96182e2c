"""Tests for the quality and toxicity classifiers on synthetic texts with rule-based labels."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from fevertrace.llm.features import (
    collect_labelled_sample,
    style_features,
    word_presence,
)
from fevertrace.llm.optimise import minimise
from fevertrace.llm.quality import (
    OrdinalModel,
    fit_quality_model,
    ordinal_loss,
    score_quality,
    filter_by_quality,
)
from fevertrace.llm.toxicity import (
    Chain,
    Link,
    drop_toxic,
    fit_toxicity_chain,
    predict_out_of_fold,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_appends_columns,
    assert_row_subset,
    documents,
    in_order,
    prose,
    create_docs_from_texts,
    with_conflicting_columns,
    words,
)
from tests.support import create_df

RATING_SCHEMA = "doc_id bigint, grade double"
FLAGS_SCHEMA = "doc_id bigint, rude int, cruel int, toxic int"
CATEGORIES = ("rude", "cruel", "toxic")
VOCABULARY = words("everyday", 300)


def rated_text(number):
    """Generate a text and its grade (0 to 3). Higher grades have fewer all-caps words."""
    rng, grade = random.Random(number), number % 4
    tokens = rng.choices(VOCABULARY, k=120)
    return (
        " ".join(f"{w.upper()}!!" if rng.random() > grade / 3 else w for w in tokens),
        grade,
    )


def flagged_text(number):
    """Generate a text and its toxicity labels, using placeholder words for two kinds of abuse."""
    rng = random.Random(number)
    is_rude = number % 5 == 0
    is_cruel = number % 7 == 0
    tokens = rng.choices(VOCABULARY, k=rng.randint(5, 90))
    tokens += [rng.choice(["grr", "brr"])] * is_rude + [
        rng.choice(["hss", "kss"])
    ] * is_cruel
    return " ".join(tokens), int(is_rude), int(is_cruel), int(is_rude or is_cruel)


def test_minimise_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)])
        return (x - 1) ** 2 + 10 * (y - x * x) ** 2, gradient

    assert minimise(rosenbrock, np.zeros(2)) == pytest.approx([1, 1], abs=1e-5)


def test_ordinal_loss_matches_reference_loss_and_numerical_gradient():
    features = style_features(pa.array([rated_text(i)[0] for i in range(12)]))
    matrix = features.keep(features.columns[:6])
    levels = np.arange(12) % 4
    point = np.array([-1, 0.2, 0.9, *np.random.default_rng(0).normal(0, 5, 6)])

    def reference_loss(params):
        cdf = 1 / (1 + np.exp(matrix.dot(params[3:])[:, None] - params[:3]))
        likelihoods = np.diff(cdf, axis=1, prepend=0, append=1)[np.arange(12), levels]
        return -np.log(likelihoods).sum() + 0.25 * params[3:] @ params[3:]

    loss, gradient = ordinal_loss(matrix, levels, point[:3], point[3:], 0.5)
    numerical_grad = [
        (reference_loss(point + step) - reference_loss(point - step)) / 2e-6
        for step in 1e-6 * np.eye(9)
    ]
    assert loss == pytest.approx(reference_loss(point)) and gradient == pytest.approx(
        numerical_grad, abs=1e-5
    )


def test_ordinal_model_predicts_class_priors_for_constant_features():
    features = style_features(pa.array(["same text"] * 10))
    model = OrdinalModel.fit(features, np.array([1] * 2 + [2] * 5 + [5] * 3), 1)
    assert model.probabilities(features)[0] == pytest.approx([0.2, 0.5, 0.3], abs=1e-3)


def test_quality_model_predicts_held_out_grades(spark):
    texts, grades = zip(*map(rated_text, range(800)), strict=True)
    docs = create_docs_from_texts(spark, texts)
    model = fit_quality_model(
        docs, create_df(spark, RATING_SCHEMA, enumerate(grades[:600]))
    )
    held_out = docs.where("doc_id >= 600")
    predictions = np.array(
        in_order(score_quality(held_out, model, 2), "expected_grade")
    )
    assert (np.diff(model.thresholds) > 0).all()
    assert np.mean(np.rint(predictions) == grades[600:]) >= 0.95
    selected_ids = in_order(filter_by_quality(held_out, model, 2), "doc_id")
    assert len({i for i in range(600, 800) if grades[i] >= 2} ^ set(selected_ids)) <= 4


def test_detects_toxicity_in_held_out_docs_and_at_end_of_long_text(spark):
    texts, *flags = zip(*map(flagged_text, range(900)), strict=True)
    long_text = " ".join(VOCABULARY * 300)
    docs = create_docs_from_texts(spark, [*texts, long_text, f"{long_text} GRR!"])
    labels = create_df(
        spark, FLAGS_SCHEMA, list(zip(range(900), *flags, strict=True))[:700]
    )
    chain = fit_toxicity_chain(docs, labels, CATEGORIES)
    scored = score_toxicity(docs.where("doc_id >= 700"), chain)
    predictions = np.rint(in_order(scored, "p_rude", "p_cruel", "p_toxic"))
    assert (predictions == [*np.transpose(flags)[700:], (0, 0, 0), (1, 0, 1)]).all()
    clean_ids = [i for i in range(900) if not flags[2][i]]
    assert in_order(drop_toxic(docs, chain), "doc_id") == [*clean_ids, 900]


def test_chain_learns_sparsely_labelled_category_from_earlier_categories():
    texts, *flags = zip(*map(flagged_text, range(1, 701)), strict=True)
    features = word_presence(pa.array(texts))
    labels = np.transpose(flags).astype(float)
    labels[15:, 2] = np.nan
    chain = Chain.fit(CATEGORIES, features, labels, 5)
    assert not chain.links[2].word_weights.any()
    assert (np.rint(chain.predict(features)[:, 2]) == flags[2]).all()


def test_learns_rare_toxic_words_that_cooccur_with_a_common_one():
    rng = random.Random(0)
    labels = np.arange(2000) < 250
    suffixes = ["grr hss"] * 40 + ["grr kss"] * 40 + ["grr"] * 170 + [""] * 1750
    texts = [" ".join([*rng.choices(VOCABULARY, k=40), suffix]) for suffix in suffixes]
    link = Link.fit(word_presence(pa.array(texts)), np.empty((2000, 0)), labels)
    test_features = word_presence(pa.array(["grr", "hss kss", " ".join(VOCABULARY)]))
    assert np.rint(link.predict(test_features, np.empty((3, 0)))).tolist() == [1, 1, 0]


def test_out_of_fold_predictions_do_not_leak_labels():
    features = word_presence(pa.array(["grr", "a", "b", "c"] * 30))
    no_upstream = np.empty((120, 0))
    labels = np.tile([1.0, 0, 0, 0], 30)
    assert (
        Link.fit(features, no_upstream, labels > 0).predict(features, no_upstream)[0]
        > 0.9
    )
    assert (
        predict_out_of_fold(features, no_upstream, labels, np.arange(120) % 2)[0] == 0
    )


def test_labelled_sample_respects_row_and_entry_limits(spark):
    docs = create_docs_from_texts(spark, [prose(i, 10) for i in range(50)])
    labels = create_df(spark, RATING_SCHEMA, [(i, i) for i in range(50)])
    _, row_limited = collect_labelled_sample(
        docs.union(docs), labels, word_presence, 20, 10**6
    )
    _, entry_limited = collect_labelled_sample(
        docs, labels.repartition(5), word_presence, 20, 75
    )
    assert (
        len(set(row_limited[:, 0])) == len(row_limited) == 20
        and (entry_limited == row_limited[:7]).all()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "grade", "toxic", "flagged", "expected_grade"
    )
    ids = [None, 1, *range(900, 910), 908]
    grades = [1, 1, 2, 0, None, math.nan, math.inf, 1, 2, 0, 1, 2, 0]
    model = fit_quality_model(
        docs, create_df(spark, RATING_SCHEMA, zip(ids, grades, strict=True))
    )
    scored = score_quality(docs, model, 1)
    assert_appends_columns(scored, docs, "expected_grade", "tail_probability")
    assert_row_subset(filter_by_quality(docs, model, 1), docs)
    predictions = in_order(scored.where("doc_id IN (900, 901, 908)"), "expected_grade")
    assert 0 < predictions[0] == predictions[1] < predictions[2] == predictions[3] < 2

    flags = [(doc_id, None, 0, i % 2) for i, doc_id in enumerate(ids)]
    chain = fit_toxicity_chain(docs, create_df(spark, FLAGS_SCHEMA, flags), CATEGORIES)
    scored = score_toxicity(docs, chain)
    assert_appends_columns(scored, docs, "p_rude", "p_cruel", "p_toxic", "flagged")
    assert_row_subset(drop_toxic(docs, chain), docs)
    assert all(r.p_rude == r.p_cruel == 0 < r.p_toxic < 1 for r in scored.collect())


def test_handles_empty_tables_and_single_grade(spark):
    docs = create_docs_from_texts(spark, ["some text"])
    empty_docs = create_docs_from_texts(spark, [])
    for ratings, expected_scores in [([], (None, None)), ([(0, 3)], (3, 1))]:
        model = fit_quality_model(docs, create_df(spark, RATING_SCHEMA, ratings))
        assert score_quality(docs, model, 1).first()[-2:] == expected_scores
        assert filter_by_quality(docs, model, 1).count() == 1
    chain = fit_toxicity_chain(
        empty_docs, create_df(spark, FLAGS_SCHEMA, []), CATEGORIES
    )
    assert score_toxicity(docs, chain).first()[-2:] == (0, False)
    assert (
        score_quality(empty_docs, model, 1).collect()
        == score_toxicity(empty_docs, chain).collect()
    )
