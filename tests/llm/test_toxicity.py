"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    write_source,
)
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

INSULTS = ["blockhead", "nincompoop", "scoundrel"]
TEXTS = [
    f"{generate_text(n, 25)} {INSULTS[n % 3] if n % 4 == 0 else ''} {generate_text(-n, 25)}"
    for n in range(400)
]
LABELS = [n % 4 == 0 for n in range(400)]


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    return ToxicityModel(TEXTS, LABELS)


def test_unseen_misspellings_score_as_toxic_and_unseen_prose_does_not(model):
    misspellings = [
        "blokhead",
        "BLOCKHEADDD",
        "ninc0mpoop",
        "nincompoops",
        "scoundrell",
        "skoundrel",
    ]
    assert (
        model.scores(
            [
                f"{generate_text(1000 + n, 20)} {word}"
                for n, word in enumerate(misspellings)
            ]
        ).min()
        > 0.5
    )
    assert model.scores([generate_text(1000 + n, 20) for n in range(50)]).max() < 0.3


def test_scores_all_edge_case_rows_without_truncation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        generate_text(1, 60_000) + " blockhead" * 2000,
        TEXTS[0],
        TEXTS[0],
    ]
    df = with_conflicting_columns(documents(spark, texts, [None] * len(texts)), "score")
    scored_df = score_toxicity(df, model)
    assert scored_df.columns == df.columns
    scores = scored_df.toArrow()["score"].to_numpy()
    assert (
        ((scores >= 0) & (scores <= 1)).all()
        and scores[0] == scores[1]
        and scores[-1] == scores[-2]
    )
    assert (scores >= 0.3).tolist() == [False] * (len(texts) - 3) + [True] * 3


@pytest.mark.parametrize(("label", "score"), [(None, 0), (0, 0), (1, 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, label, score):
    df = documents(spark, ["some", "texts", None]).withColumn(
        "toxic", F.lit(label).cast("int")
    )
    assert {
        row.score for row in score_toxicity(df, fit_toxicity_model(df, df)).collect()
    } == {score}


def test_uninformative_training_texts_give_neutral_scores():
    assert ToxicityModel(["!", "?"], [True, False]).scores(
        ["", "word"]
    ) == pytest.approx(0.5, abs=0.01)


def test_empty_input(spark, tmp_path):
    assert (
        toxicity_scores(
            spark, write_source(spark, tmp_path, documents=[], labels=[])
        ).count()
        == 0
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(name: str, flip_held_out: bool) -> dict:
        labels = [
            (n, 1, int(label ^ (flip_held_out and zlib.crc32(b"%d" % n) % 4 == 2)))
            for n, label in enumerate(LABELS)
        ]
        rows = [(n, text, name, name, 0) for n, text in enumerate(TEXTS)]
        return collect_by_id(
            toxicity_scores(
                spark,
                write_source(spark, tmp_path / name, documents=rows, labels=labels * 2),
            )
        )

    assert compute_scores("true", flip_held_out=False) == compute_scores(
        "flipped", flip_held_out=True
    )


def test_held_out_f1_score_on_sample(spark, large_sample):
    results = collect_by_id(toxicity_scores(spark, large_sample))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in results.items()
    )
    labels = [
        row
        for row in read_sample_rows(large_sample, "labels")
        if results[row["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(row["toxic"], results[row["doc_id"]]["predicted"]) for row in labels]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.9
