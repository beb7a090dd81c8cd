"""Tests for the toxicity model trained on document-level labels. The insults are made-up nonsense words."""

import random

import pytest
from pyspark.sql.functions import col

from tests.builders import create_df
from tests.compare import bag_of, collect_rows
from tests.costs import shuffled
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    create_docs_df,
    random_text,
    with_conflicting_columns,
)
from viewlake.llm import queries
from viewlake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from viewlake.session import session_settings
from viewlake.storage import materialize

_LABEL_SCHEMA = "doc_id long, toxic int"
_NON_TOXIC_WORDS = random_text(300, 0).split()


def random_sentences(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(_NON_TOXIC_WORDS, k=8)).capitalize() + ". "
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = []
    for n in range(300):
        sentences = random_sentences(3 + n % 20, n)
        if n % 5 == 0:
            sentences.insert(
                n % 3,
                f"{_NON_TOXIC_WORDS[n]} {('zörblak', 'zörblaks', 'grumnik')[n % 3]} {_NON_TOXIC_WORDS[-n]}! ",
            )
        texts.append("".join(sentences))
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (300, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        documents(spark, [*texts, None]), create_df(spark, _LABEL_SCHEMA, labels)
    )


def test_locates_toxic_sentence_at_end_of_long_document(spark, model):
    insult = "Du ZÖRBLAKKEN, du grumnik.\n"
    clean_text = "".join(random_sentences(30_000, -1))
    docs = documents(spark, [f"{clean_text}{insult}Bye", clean_text])
    toxic_row, clean_row = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert (toxic_row.predicted, clean_row.predicted, clean_row.offending) == (1, 0, [])
    assert [
        toxic_row.text.encode()[span.start : span.end].decode()
        for span in toxic_row.offending
    ] == [insult]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    (row,) = score_toxicity(
        documents(spark, ["Zör. Zör."]), model, threshold=0
    ).collect()
    first, second = (span.score for span in row.offending)
    assert 0 < first < 0.9999 and row.score == pytest.approx(
        1 - (1 - first) * (1 - second)
    )


def test_edge_cases_are_non_toxic_and_duplicates_get_same_prediction(spark, model):
    docs = with_conflicting_columns(
        create_docs_df(spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, "grumnik")] * 2])
    )
    scored_df = score_toxicity(docs, model)
    assert bag_of(scored_df, "predicted") == {(0,): len(EDGE_CASE_TEXTS), (1,): 2}
    assert collect_rows(scored_df.filter("doc_id < 2"), "score") == [(0.0,), (0.0,)]
    assert_columns_preserved(scored_df, "score")
    assert bag_of(drop_toxic(docs, model)) == bag_of(docs.filter("doc_id IS NOT NULL"))


@pytest.mark.parametrize("max_documents", [12_000, 120])
def test_heavily_duplicated_toxic_document_does_not_mask_other_insults(
    spark, max_documents
):
    insults = ["zörblak", "grumnik", "vlorp"]
    toxic_texts = [
        f"{''.join(random_sentences(5, n))}{insults[n % 3]}!" for n in range(60)
    ]
    clean_texts = ["".join(random_sentences(5, n)) for n in range(60, 300)]
    words = random_text(1_500, 1).split()
    duplicates = [" ".join([*words, "grumnik!"])] * 75
    near_duplicates = [
        " ".join([*words[: 20 * n], f"edit{n}", *words[20 * n + 1 :], "grumnik!"])
        for n in range(75)
    ]
    texts = [*clean_texts, *toxic_texts, *duplicates, *near_duplicates]
    labels_df = create_df(
        spark,
        _LABEL_SCHEMA,
        [(n, int(n >= len(clean_texts))) for n in range(len(texts))],
    )
    trained_model = train_toxicity_model(
        documents(spark, texts), labels_df, max_documents
    )

    unseen_texts = [
        f"{''.join(random_sentences(5, -1))}{suffix}!"
        for suffix in (*insults, " ".join(words[:50]))
    ]
    scored_df = score_toxicity(
        documents(spark, [*unseen_texts, duplicates[0]]), trained_model
    ).orderBy("doc_id")
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 1, 0, 1]


def test_learns_every_insult_in_large_vocabulary(spark):
    insults = [f"{n:04}" for n in range(3_000)]
    rng = random.Random(0)
    toxic_texts = ["! ".join(rng.sample(insults, 1_500) * 3) for _ in range(40)]
    clean_texts = ["".join(random_sentences(5, n)) for n in range(120)]
    labels_df = create_df(
        spark, _LABEL_SCHEMA, [(n, int(n < len(toxic_texts))) for n in range(160)]
    )
    trained_model = train_toxicity_model(
        documents(spark, [*toxic_texts, *clean_texts]), labels_df
    )
    assert bag_of(
        score_toxicity(documents(spark, insults), trained_model), "predicted"
    ) == {(1,): len(insults)}


def test_toxic_near_duplicate_of_clean_text_is_separate_training_example(spark):
    clean_texts = ["".join(random_sentences(20, n)) for n in range(40)]
    docs = documents(
        spark, [*clean_texts, *[f"{text}Grumnik!" for text in clean_texts]]
    )
    trained_model = train_toxicity_model(
        docs, create_df(spark, _LABEL_SCHEMA, [(n, n // 40) for n in range(80)])
    )
    assert bag_of(drop_toxic(docs, trained_model)) == bag_of(docs.filter("doc_id < 40"))


def test_unlabelled_texts_are_not_shuffled_when_labels_exceed_broadcast_threshold(
    spark,
):
    labelled_texts = [
        f"{''.join(random_sentences(5, n))}{'Grumnik!' * (n % 2)}" for n in range(80)
    ]
    unlabelled_texts = [random.Random(n).randbytes(10_000).hex() for n in range(200)]
    docs = materialize(documents(spark, [*labelled_texts, *unlabelled_texts]))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffled(spark) as shuffle_metrics:
        trained_model = train_toxicity_model(
            docs, create_df(spark, _LABEL_SCHEMA, [(n, n % 2) for n in range(80)])
        )
    assert 0 < shuffle_metrics.bytes_written < sum(map(len, unlabelled_texts)) / 4
    assert bag_of(score_toxicity(docs, trained_model), "predicted") == {
        (1,): 40,
        (0,): 240,
    }


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)]])
def test_model_trained_without_both_classes_predicts_non_toxic(spark, labels):
    docs = documents(spark, ["grumnik"])
    untrained_model = train_toxicity_model(
        docs, create_df(spark, _LABEL_SCHEMA, labels)
    )
    assert collect_rows(
        score_toxicity(docs, untrained_model), "score", "predicted"
    ) == [(0.0, 0)]
    assert collect_rows(score_toxicity(documents(spark, []), untrained_model)) == []


def test_meets_recall_and_precision_targets_on_held_out_set(spark, data_root):
    tables = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, tables).join(
        queries.load(spark, tables, "labels"), "doc_id"
    )
    confusion_matrix = bag_of(scored_df.filter(col("held_out")), "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 19 * confusion_matrix[0, 1]
    )
