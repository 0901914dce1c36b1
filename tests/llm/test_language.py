import zlib

import numpy as np
import pytest

from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import frame, read_raw_rows, collect_tuples
from tillhouse.llm.language import fit_language_model, identify_language
from tillhouse.llm.queries import document_languages

LABELLED_SCHEMA = "lang string, text string"
TRAINING_SAMPLES = [
    (name, generate_text(seed, 5 + seed, name))
    for name in ("aa", "bb", "cc")
    for seed in range(80)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        frame(
            spark,
            LABELLED_SCHEMA,
            [*TRAINING_SAMPLES, (None, "ka ki"), ("aa", None), ("zz", "123")],
        )
    )


def test_held_out_documents_are_classified_correctly_and_kept(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_raw_rows(sample, "documents")}
    predictions = document_languages(spark, sample).collect()
    assert sorted((row.doc_id, row.held_out) for row in predictions) == [
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in labels
    ]
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.99
    )
    assert np.mean([row.rejected for row in predictions]) < 0.003 and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_rejects_texts_in_unseen_languages(spark, model):
    texts = [
        generate_text(100, 60, "bb"),
        generate_text(100, 60, "dd"),
        "the quick brown fox jumps over a lazy dog while we watch",
    ]
    predictions = collect_tuples(
        identify_language(documents(spark, enumerate(texts)), model),
        "doc_id",
        "rejected",
        "lang_pred",
    )
    assert [rejected for _, rejected, _ in predictions] == [False, True, True]
    assert {lang for _, _, lang in predictions} <= {"aa", "bb", "cc"}


def test_language_with_two_scripts_gets_centroid_per_script(spark):
    training_df = frame(
        spark,
        LABELLED_SCHEMA,
        [("two" if lang != "bb" else lang, text) for lang, text in TRAINING_SAMPLES],
    )
    docs = documents(
        spark, enumerate([generate_text(200, 300, "aa"), generate_text(200, 300, "cc")])
    )
    predictions = identify_language(
        docs, fit_language_model(training_df, sample_per_language=50)
    ).collect()
    assert all(row.lang_pred == "two" and row.score > 0.85 for row in predictions)


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... ²½"),
        (4, generate_text(5, 300_000, "cc").upper()),
        (None, generate_text(6, 30)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[-1]]), "Score", "lang"
    )
    predictions_df = identify_language(docs, model, keep=["doc_id", "Score", "lang"])
    assert predictions_df.columns == [
        "doc_id",
        "lang",
        "lang_pred",
        "score",
        "rejected",
    ]
    expected = (
        [(None, "aa", False)] * 2
        + [(doc_id, "und", True) for doc_id in (1, 2, 3)]
        + [(4, "cc", False)]
    )
    assert collect_tuples(predictions_df, "doc_id", "lang_pred", "rejected") == expected
    assert identify_language(documents(spark, []), model).count() == 0


def test_ties_break_alphabetically_and_empty_model_rejects_all(spark):
    docs = documents(spark, [(1, "same")])
    tied_model = fit_language_model(
        frame(spark, LABELLED_SCHEMA, [("y", "same"), ("x", "same")])
    )
    assert collect_tuples(identify_language(docs, tied_model), "lang_pred") == [("x",)]
    assert collect_tuples(
        identify_language(docs, fit_language_model(frame(spark, LABELLED_SCHEMA, [])))
    ) == [(1, "und", 0.0, True)]
