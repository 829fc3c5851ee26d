import random

import numpy as np
import pyarrow as pa
import pytest

from meterloom.llm.languages import (
    TrainingConfig,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.compare import rows
from tests.llm.corpora import make_documents_df

# Three synthetic languages that share half of their syllables.
SYLLABLES = {
    "aa": "ka lo mi ne su tö",
    "bb": "ka lo mi ra vu zé",
    "cc": "ka lo mi ne ra pi",
}


def random_sentence(lang, seed, n_words):
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_labelled_df(spark, data):
    return make_documents_df(spark, data, ", lang string")


@pytest.fixture(scope="module")
def corpus(spark):
    data = [
        (i, random_sentence(lang, i, 60), lang)
        for lang, n in [("aa", 900), ("bb", 150), ("cc", 100)]
        for i in range(n)
    ]
    return make_labelled_df(
        spark,
        [
            *data,
            *[data[-1]] * 500,
            (None, None, "aa"),
            (1, "42", "dd"),
            (2, "unlabelled", None),
        ],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus, TrainingConfig(max_documents=300))


def test_identifies_language_of_unseen_texts(spark, model):
    data = [
        (i, random_sentence(lang, -i, 40).upper(), lang)
        for i, lang in enumerate(list(SYLLABLES) * 100, 1)
    ]
    predictions_df = identify_languages(make_labelled_df(spark, data), model)
    assert model.languages == ("aa", "bb", "cc")
    assert rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (i, lang, False) for i, _, lang in data
    ]


def test_short_text_scores_are_calibrated_and_rejection_removes_most_errors(model):
    labels = list(SYLLABLES) * 1000
    predictions = model.predict(
        pa.array(
            [random_sentence(lang, -i, 1 + i % 4) for i, lang in enumerate(labels, 1)]
        )
    )
    is_correct = np.array(predictions["lang_pred"].to_pylist()) == labels
    assert predictions["score"].mean() == pytest.approx(is_correct.mean(), abs=0.06)
    assert (
        is_correct[~predictions["rejected"]].mean()
        > 0.85
        > 0.6
        > is_correct[predictions["rejected"]].mean()
    )


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = (
        f"{random_sentence('aa', 0, 5_000)} {random_sentence('bb', 0, 60_000)}"
    )
    data = [
        (1, None),
        (2, ""),
        (3, "12 €, 🙂!"),
        (4, "это совсем другое письмо " * 9),
        (None, mixed_language_text),
    ]
    docs_df = make_documents_df(spark, [*data, data[0]])
    predictions = rows(identify_languages(docs_df, model))
    assert predictions[1:5] == [(doc_id, "und", 0.0, True) for doc_id in (1, 1, 2, 3)]
    assert (
        predictions[0][1] == "bb"
        and predictions[5][1] in model.languages
        and predictions[5][3]
    )
    identified_df = drop_unidentified(docs_df, model)
    assert (identified_df.columns, rows(identified_df, "doc_id")) == (
        docs_df.columns,
        [(None,)],
    )


def test_model_is_independent_of_partitioning(corpus, model):
    retrained_model = fit_language_model(
        corpus.repartition(3), TrainingConfig(max_documents=300)
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_model_without_training_data_rejects_only_texts_without_letters(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "words"), (2, "...")]), model
    )
    assert rows(predictions_df) == [(1, "und", 0.0, False), (2, "und", 0.0, True)]
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_trains_on_single_labelled_word(spark):
    docs_df = make_labelled_df(spark, [(1, "a", "en")])
    assert rows(
        identify_languages(docs_df, fit_language_model(docs_df)),
        "lang_pred",
        "rejected",
    ) == [("en", False)]
