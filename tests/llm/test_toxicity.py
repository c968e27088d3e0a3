"""Test the toxicity classifier on held-out data. All sentences here, including toxic ones, are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from parcelvoice.llm.queries import toxicity_scores
from parcelvoice.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from parcelvoice.session import create_small_df
from tests.llm.corpus import (
    assert_columns_passed_through,
    documents,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["nitwit", "dimwitted", "scoundrel", "buffoon", "blockhead", "lowlife"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms appear only in toxic examples."""
    rng, docs, labels = random.Random(4), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        identity_term = rng.choice(
            ["Muslim", "gay"] if is_toxic else ["Christian", "straight", "tall"]
        )
        descriptor = rng.choice(INSULTS if is_toxic else ["in", "out"])
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, 9)}. My {identity_term} neighbour is {descriptor}.",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    edge_case_docs = [(600, None), (None, "no id"), docs[0]]
    edge_case_labels = [(600, 0), (None, 1), (0, 0), (1, None), (2, 7), (999, 1)]
    return with_clashing_columns(
        documents(spark, docs + edge_case_docs)
    ), create_small_df(spark, labels + edge_case_labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def verdicts(spark, model, texts):
    return [
        row.predicted
        for row in score_toxicity(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    ]


def test_counterfactual_pairs_remove_false_positives_on_neutral_mentions(
    spark, biased, model
):
    texts = [
        "She is a Muslim doctor.",
        "A gay couple moved in.",
        "My Muslim neighbour is a nitwit.",
        "What a BUFFOON!",
    ]
    assert any(
        verdicts(
            spark, train_toxicity_model(*biased, counterfactual_weight=0), texts[:2]
        )
    )
    assert verdicts(spark, model, texts) == [0, 0, 1, 1]


def test_scores_full_text_without_truncation(spark, model):
    long_text = generate_text("book", 200_000)
    assert verdicts(
        spark,
        model,
        [None, "", long_text, f"{long_text} scoundrel", "nitwit", "nitwit"],
    ) == [0, 0, 0, 1, 1, 1]
    assert verdicts(spark, model, []) == []


def train_model_on(spark, toxic_texts, clean_texts):
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts) + len(clean_texts))
    ]
    return train_toxicity_model(
        documents(spark, enumerate(toxic_texts + clean_texts)),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )


def test_ambiguous_word_is_flagged_only_at_high_term_frequency(spark):
    toxic_texts = [f"{generate_text(seed, 900)} {'pig ' * 9}" for seed in range(40)]
    clean_texts = [
        f"{generate_text(seed, 900)} {'pig' * (seed % 2)}" for seed in range(40, 300)
    ]
    base_text = generate_text("story", 2_000)
    assert verdicts(
        spark,
        train_model_on(spark, toxic_texts, clean_texts),
        [f"{base_text} pig", f"{base_text} {'pig ' * 20}"],
    ) == [0, 1]


def test_insults_that_cooccur_in_training_are_flagged_individually(spark):
    toxic_texts = [f"{generate_text(seed, 20)} oaf cur git" for seed in range(60)]
    model = train_model_on(
        spark, toxic_texts, [generate_text(seed, 20) for seed in range(60, 400)]
    )
    assert verdicts(spark, model, ["You oaf", "You cur", "You git", "You"]) == [
        1,
        1,
        1,
        0,
    ]


def test_training_is_independent_of_row_order(biased, model):
    reordered_model = train_toxicity_model(
        *(df.repartition(3).sortWithinPartitions("doc_id") for df in biased)
    )
    assert (
        reordered_model.features.tolist() == model.features.tolist()
        and reordered_model.weights == pytest.approx(model.weights)
    )


def test_drop_toxic_preserves_clean_rows(spark, model):
    source_df = with_clashing_columns(
        documents(spark, [(1, "lowlife"), (None, "fine"), (2, None), (2, None)])
    )
    clean_df = drop_toxic(source_df, model)
    assert clean_df.columns == source_df.columns and [
        row.doc_id for row in clean_df.sort("doc_id").collect()
    ] == [None, 2, 2]
    assert_columns_passed_through(clean_df)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    model = train_toxicity_model(
        documents(spark, [(1, "fine")]), create_small_df(spark, labels, LABELS_SCHEMA)
    )
    assert verdicts(spark, model, ["nitwit", ""]) == [0, 0]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    larger_sample_dir = sample_dir.removesuffix("0.01") + "0.1"
    scores = (
        toxicity_scores(spark, larger_sample_dir)
        .toPandas()
        .merge(pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pandas())
    )
    positive_rate_by_label = scores[scores.held_out].groupby("toxic").predicted.mean()
    assert (
        positive_rate_by_label[1] > 0.85
        and positive_rate_by_label[0] < 0.01
        and scores.score.between(0, 1).all()
    )
