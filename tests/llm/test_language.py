"""Tests for language identification: gradient checks, held-out accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.builders import create_df
from tests.compare import bag_of, get_physical_plan, collect_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    create_docs_df,
    random_text,
    with_conflicting_columns,
)
from viewlake.llm import gru, queries
from viewlake.llm.language import (
    identify_language,
    label_language_spans,
    train_language_model,
)

# Two synthetic languages with different alphabets.
_ALPHABETS = {"aa": "abcdefghijklmä", "zz": "klmnopqrstuvwxyzé"}
_LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (2 * n + lang_index, random_text(30, n, _ALPHABETS[lang]), lang)
        for n in range(40)
        for lang_index, lang in enumerate(_ALPHABETS)
    ]
    return create_df(
        spark,
        _LABELLED_SCHEMA,
        [
            *rows,
            rows[0],
            (None, "x", "no id"),
            (900, None, "no text"),
            (901, "x", None),
        ],
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples, steps=80)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.ByteGru.untrained(3, 2, rng, np.float64)
    symbols = rng.choice([0, 7, 255, gru.PADDING], (6, 4))
    labels = rng.integers(2, size=(6, 4))
    _, gradients = network.gradients(symbols, labels)
    for weights, gradient in zip(network.parameters, gradients):
        perturbation = rng.normal(size=weights.shape) * 1e-6
        weights += perturbation
        loss_plus, _ = network.gradients(symbols, labels)
        weights -= 2 * perturbation
        loss_minus, _ = network.gradients(symbols, labels)
        weights += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_predictions_use_bidirectional_context():
    network = gru.ByteGru.untrained(4, 2, np.random.default_rng(0))
    middle_probs = network.probabilities(np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T)[
        0, 1
    ]
    assert len(set(middle_probs.tolist())) == 3


def test_classifies_held_out_documents_accurately(spark, tables):
    predictions_df = queries.document_languages(spark, tables).join(
        queries.load(spark, tables), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg((col("lang_pred") == col("lang")).cast("int")))
        .first()[0]
        >= 0.95
    )
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == 200


def test_prediction_uses_full_text_and_spans_cover_every_byte(spark, model):
    prefix = random_text(3_000, 1, _ALPHABETS["aa"])
    text = f"{prefix} {random_text(200_000, 2, _ALPHABETS['zz'])}"
    labelled_df = label_language_spans(
        identify_language(documents(spark, [text, None]), model), model
    )
    row, null_text_row = labelled_df.orderBy("doc_id").collect()
    assert (
        row.lang_pred == "zz"
        and sum(row.lang_scores.values()) == pytest.approx(1)
        and null_text_row.lang_spans == []
    )
    assert [span.start for span in row.lang_spans] + [len(text.encode())] == [
        0,
        *[span.end for span in row.lang_spans],
    ]
    prefix_lang_bytes = sum(
        end - start
        for start, end, lang in row.lang_spans
        if lang == "aa" and start < len(prefix)
    )
    assert prefix_lang_bytes > 0.9 * len(prefix)


def test_texts_without_letters_are_undetermined_and_duplicates_get_same_prediction(
    spark, model
):
    rows = [(1, None), (2, ""), (3, "12 ?! 😀"), *[(None, "abc def")] * 2]
    predictions_df = identify_language(
        with_conflicting_columns(create_docs_df(spark, rows)), model
    )
    assert bag_of(predictions_df, "lang_pred", col("score") > 0.5) == {
        ("und", False): 3,
        ("aa", True): 2,
    }
    assert_columns_preserved(predictions_df, "score")
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_training_skips_invalid_rows_and_is_independent_of_partitioning(
    examples, model
):
    retrained_model = train_language_model(examples.repartition(5), steps=80)
    assert model.languages == retrained_model.languages == ["aa", "zz"]
    assert all(
        map(
            np.array_equal, model.network.parameters, retrained_model.network.parameters
        )
    )


def test_handles_empty_input(spark, model):
    untrained_model = train_language_model(create_df(spark, _LABELLED_SCHEMA, []))
    assert collect_rows(
        identify_language(documents(spark, ["abc"]), untrained_model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert collect_rows(identify_language(documents(spark, []), model)) == []
