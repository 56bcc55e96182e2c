"""Tests for language identification on synthetic languages, and filter accuracy vs. exact sets."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, unhex

from fevertrace.llm import languages
from fevertrace.llm.languages import (
    NGRAM_BYTES,
    LanguageFilter,
    fit_language_filter,
    identify_languages,
    filter_by_language,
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
)

# Use more than eight languages so that the bitmasks span two byte planes. All but the last
# sample their letters from the same alphabet.
LANGUAGE_ALPHABETS = {
    f"l{i}": "".join(random.Random(i).sample("abcdefghijklmnopqrst", 6))
    for i in range(10)
}
LANGUAGE_ALPHABETS["greek"] = "αβγδεζ"


def ngrams_of(text):
    padded = b" ".join(
        [b"", *re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()), b""]
    )
    ngrams = [
        padded[i : i + n] for n in NGRAM_BYTES for i in range(len(padded) - n + 1)
    ]
    return np.array([int.from_bytes(ngram, "little") for ngram in ngrams], np.uint64)


def create_labelled_docs(spark, ids, n_words):
    langs = [list(LANGUAGE_ALPHABETS)[i % len(LANGUAGE_ALPHABETS)] for i in ids]
    pairs = zip(ids, langs, strict=True)
    return documents(
        spark,
        [(i, prose(i, n_words, LANGUAGE_ALPHABETS[lang]), lang) for i, lang in pairs],
    )


@pytest.fixture(scope="module")
def model(spark):
    mislabelled = documents(
        spark,
        [(-1, prose(-1, 40, LANGUAGE_ALPHABETS["greek"]), "l0"), (-2, None, "xx")],
    )
    return fit_language_filter(
        create_labelled_docs(spark, range(220), 80).union(mislabelled)
    )


def test_held_out_accuracy(spark, model):
    result = identify_languages(
        create_labelled_docs(spark, range(1000, 1330), 6), model
    )
    assert result.where("lang = lang_pred").count() >= 0.98 * 330


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    mixed_text = f"{prose(1, 9000, LANGUAGE_ALPHABETS['l1'])} {prose(2, 20_000, LANGUAGE_ALPHABETS['l9'])}"
    docs = create_docs_from_texts(
        spark, [mixed_text, prose(3, 9, LANGUAGE_ALPHABETS["greek"]).upper()]
    )
    assert in_order(identify_languages(docs, model), "lang_pred") == ["l9", "greek"]


def test_coverage_matches_exact_set_membership(monkeypatch):
    monkeypatch.setattr(languages, "CELLS_PER_NGRAM", 2000)
    ngrams_by_lang = {
        lang: np.unique(ngrams_of(prose(0, 100, alphabet)))
        for lang, alphabet in LANGUAGE_ALPHABETS.items()
    }
    texts = [
        "",
        "A",
        "ab, 12 ba!",
        prose(1, 12_000, "abcdef"),
        "αβ γ",
        " ",
        prose(2, 30, "mnb"),
    ]
    expected = [
        [
            np.isin(doc_ngrams, lang_ngrams).sum() / max(len(doc_ngrams), 1)
            for lang_ngrams in ngrams_by_lang.values()
        ]
        for doc_ngrams in map(ngrams_of, texts)
    ]
    actual = LanguageFilter.of_ngrams(ngrams_by_lang).coverage(pa.array(texts))
    assert actual == pytest.approx(np.array(expected), abs=1e-4)


def test_coverage_corrects_for_false_positives_in_saturated_slice(monkeypatch):
    monkeypatch.setattr(languages, "CELLS_PER_NGRAM", 1)
    text = prose(1, 4000, "nopqrstuvwxyz")
    doc_ngrams = np.unique(ngrams_of(text))
    saturating_ngrams = np.unique(ngrams_of(prose(2, 20_000, "abcdefghijklm")))
    model = LanguageFilter.of_ngrams(
        {"crowded": saturating_ngrams, "sparse": doc_ngrams[::5]}
    )
    assert model.false_positive_rates[0] > 0.3
    assert model.coverage(pa.array([text]))[0] == pytest.approx([0, 0.2], abs=0.06)


def test_filters_out_unknown_and_disallowed_languages(spark, model):
    texts = [
        prose(1, 20, LANGUAGE_ALPHABETS["l2"]),
        prose(2, 20, LANGUAGE_ALPHABETS["greek"]),
        prose(3, 20, "жзиклм"),
    ]
    docs = create_docs_from_texts(spark, [*texts, "1234", None])
    assert in_order(filter_by_language(docs, model), "doc_id") == [0, 1]
    assert in_order(filter_by_language(docs, model, ["greek"]), "doc_id") == [1]


def test_breaks_ties_by_document_count(spark):
    docs = documents(
        spark, [(1, "abc", "x"), (2, "abc", "z"), (3, "abc", "z"), (4, "abc", "y")]
    )
    assert set(
        in_order(identify_languages(docs, fit_language_filter(docs)), "lang_pred")
    ) == {"z"}


def test_training_sample_respects_max_documents(spark):
    docs = documents(
        spark, [(i, letter * 9, "x") for i, letter in enumerate("abcdefghijkl")]
    )
    scores = in_order(
        identify_languages(docs, fit_language_filter(docs, max_documents=5)), "score"
    )
    assert sum(score > 0.9 for score in scores) == 5


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "score", "ngram")
    model = fit_language_filter(docs)
    result = identify_languages(docs, model)
    assert_appends_columns(result, docs, "lang_pred", "score")
    assert in_order(result.where("lang_pred = 'und'"), "doc_id", "score") == [
        (doc_id, 0) for doc_id in (None, 900, 901, 902, 904)
    ]
    assert_row_subset(filter_by_language(docs, model), docs)
    # A synthetic byte sequence that is not valid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert identify_languages(invalid_utf8_df, model).first().lang_pred == "aa"


def test_handles_empty_tables(spark, model):
    assert identify_languages(create_docs_from_texts(spark, []), model).collect() == []
    empty_model = fit_language_filter(create_docs_from_texts(spark, []))
    assert in_order(
        identify_languages(create_docs_from_texts(spark, ["abc"]), empty_model),
        "lang_pred",
    ) == ["und"]
    assert in_order(
        filter_by_language(
            create_docs_from_texts(spark, ["abc", "12", None]), empty_model
        ),
        "text",
    ) == ["abc"]
