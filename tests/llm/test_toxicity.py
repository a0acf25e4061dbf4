"""The insults and threats in this module are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pytest

from curricle.llm.arrays import Ragged
from curricle.llm.queries import read_table
from curricle.llm.toxicity import (
    Sparse,
    TrainingConfig,
    fit_chain,
    score_categories,
    train_chain,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, make_df

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    rows = make_edge_case_rows()
    labels = [
        (None, 1, 1, 1),
        (9000, 0, None, 0),
        (9004, 0, 0, 0),
        (9004, 0, 0, 0),
        (777_777, 1, 1, 1),
    ]
    for doc_id in range(600):
        has_insult = doc_id % 7 == 0
        has_threat = doc_id % 11 == 0
        rows.append(
            (
                doc_id,
                generate_text(doc_id, 20 + doc_id % 200)
                + " dolt," * has_insult
                + " Smite!" * has_threat,
            )
        )
        labels.append(
            (
                doc_id,
                int(has_insult),
                int(has_threat),
                None if doc_id % 10 == 3 else int(has_insult or has_threat),
            )
        )
    return train_chain(
        documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels), CATEGORIES
    )


def test_detects_each_category_anywhere_in_text(spark, chain):
    rows = [
        (1, "you DOLT " + generate_text(1001, 50)),
        (2, generate_text(1002, 3000) + " smite" * 25),
        (3, generate_text(1003, 50)),
    ]
    prediction_exprs = (f"{category}_score > 0.5" for category in CATEGORIES)
    predictions_df = score_categories(documents(spark, rows), chain).selectExpr(
        "doc_id", *prediction_exprs
    )
    assert to_multiset(predictions_df) == to_multiset(
        [(1, True, False, True), (2, False, True, True), (3, False, False, False)]
    )


def test_edge_case_rows_are_not_toxic(spark, chain):
    scored_rows = (
        score_categories(documents(spark, make_edge_case_rows()), chain)
        .select("doc_id", "toxic_score", "features")
        .collect()
    )
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(
        row.toxic_score < 0.5 and row.features == "theirs" for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.toxic_score == 0} == {
        9000,
        9001,
        9002,
        None,
    }
    assert score_categories(documents(spark, []), chain).collect() == []


def test_chain_relies_on_upstream_model_only_if_it_generalizes_out_of_fold():
    rng = random.Random(1)
    labels = np.repeat([rng.randint(0, 1) for _ in range(150)], 6)
    folds = np.repeat(np.arange(150) % 3, 6)

    def fit_upstream_weight(feature_ids):
        features = Sparse(
            Ragged(feature_ids.astype(np.int32), np.arange(len(labels) + 1)),
            np.ones(len(labels)),
        )
        second_labels = np.where(np.arange(len(labels)) % 6 == 0, labels, -1)
        model = fit_chain(
            features,
            {"first": labels, "second": second_labels},
            folds,
            TrainingConfig(),
        )
        return model.links["second"].dense_weights[-1]

    overfit_features = np.arange(len(labels)) // 6
    predictive_features = labels * 20 + np.arange(len(labels)) // 18 % 20
    assert (
        fit_upstream_weight(overfit_features) < 1
        and fit_upstream_weight(predictive_features) > 5
    )


def test_empty_training_set_predicts_non_toxic(spark):
    chain = train_chain(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, []), CATEGORIES
    )
    assert (
        score_categories(documents(spark, [(1, "dolt")]), chain).first().toxic_score
        < 1e-9
    )


def test_held_out_accuracy_with_capped_training_sample(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = train_chain(
        docs_df,
        labels_df.where("doc_id % 4 > 0"),
        ["quality", "toxic"],
        TrainingConfig(max_examples=2500),
    )
    held_out_df = score_categories(docs_df, chain).join(
        labels_df.where("doc_id % 4 = 0"), "doc_id"
    )
    confusion_matrix = to_multiset(
        held_out_df.selectExpr("toxic", "int(toxic_score >= 0.5)")
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
