"""Tests for language ID. Each synthetic language has its own alphabet, mostly shared within its language family."""

import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    write_source,
)
from tillhouse.llm.language_id import (
    LANGUAGE_FAMILIES,
    LanguageModel,
    drop_unidentified,
    identify_languages,
)
from tillhouse.llm.queries import document_languages

ALPHABETS = {
    "da": "abcdefæ",
    "no": "abcdefø",
    "sv": "abcdefä",
    "es": "lmnopqñ",
    "pt": "lmnopqã",
    "xx": "абвгде",
}
TRAINING_ROWS = [
    (generate_text(seed, 40, alphabet), language)
    for language, alphabet in ALPHABETS.items()
    for seed in range(30)
]


@pytest.fixture(scope="module")
def model() -> LanguageModel:
    return LanguageModel(*zip(*TRAINING_ROWS, strict=True), LANGUAGE_FAMILIES)


def test_trains_one_classifier_per_family_and_per_pair_within_family(model):
    assert len(model.between.machines) == 3
    pair_counts = {
        family: len(ensemble.machines) for family, ensemble in model.within.items()
    }
    assert pair_counts == {"Germanic": 3, "Romance": 1, "xx": 0}
    languages, scores = model.predict(
        [generate_text(99, 15, alphabet).upper() for alphabet in ALPHABETS.values()]
    )
    assert languages.tolist() == list(ALPHABETS) and scores.min() > 0.8


def test_handles_edge_case_rows(spark, model):
    mostly_swedish = (
        generate_text(1, 2000, ALPHABETS["es"])
        + " "
        + generate_text(2, 80_000, ALPHABETS["sv"])
    )
    texts = [
        None,
        "",
        " \n",
        "12 + 3 👍",
        "́",
        "汉字",
        mostly_swedish,
        TRAINING_ROWS[0][0],
        TRAINING_ROWS[0][0],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "score", "LANG_PRED"
    )
    predictions = identify_languages(docs_df, model).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:5]] == [("und", 0)] * 5
    assert predictions[5].lang_pred in ALPHABETS and predictions[5].score < 0.5
    assert [row.lang_pred for row in drop_unidentified(docs_df, model).collect()] == [
        "sv",
        "da",
        "da",
    ]


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0)), ("und", ("und", 0)), ("en", ("en", 1))]
)
def test_zero_or_one_labelled_language(spark, tmp_path, lang, expected):
    source_dir = write_source(
        spark,
        tmp_path,
        documents=[(0, "words", lang, None, None), (None, "more", None, None, None)],
    )
    assert (
        document_languages(spark, source_dir).select("lang_pred", "score").collect()
        == [expected] * 2
    )


def test_empty_input(spark, tmp_path):
    assert (
        document_languages(spark, write_source(spark, tmp_path, documents=[])).count()
        == 0
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rows = [(0, "abc abc", "da", None, None), (5, "абв абв", "xx", None, None)]
    predictions = collect_by_id(
        document_languages(spark, write_source(spark, tmp_path, documents=rows))
    )
    assert [
        (predictions[n]["held_out"], predictions[n]["lang_pred"]) for n in (0, 5)
    ] == [(False, "da"), (True, "da")]


def test_held_out_accuracy_on_sample_data(spark, sample):
    predictions = collect_by_id(document_languages(spark, sample))
    held_out = [
        row
        for row in read_sample_rows(sample, "documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        sum(predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out)
        >= 0.98 * len(held_out)
        > 200
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
