"""Test language identification for held-out accuracy and edge-case behavior."""

import random

import pytest
from pyspark.sql.functions import avg, col, count, lit

from starshelf.llm import language
from starshelf.llm.language import LanguageModel
from starshelf.llm.queries import language_id
from starshelf.llm.tables import load
from starshelf.sources.tables import create_local_df
from tests.llm.corpus import SYLLABLES, collect_by_id, documents, generate_text


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 100, lang), lang) for lang in SYLLABLES for _ in range(40)
    ]
    return create_local_df(
        spark,
        rows + [(None, "aa"), ("123", "dd"), ("kalo", None)],
        "text string, lang string",
    )


def test_high_accuracy_and_low_rejection_rate_on_held_out_documents(
    spark, data_folders
):
    data_dir = data_folders["sf0.1"]
    predictions = (
        language_id(spark, data_dir)
        .join(load(spark, data_dir, "documents"), "doc_id")
        .filter("held_out")
    )
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    n_docs, accuracy, rejection_rate = predictions.select(
        count("*"), avg(is_correct), avg(col("rejected").cast("int"))
    ).first()
    assert n_docs > 3000 and accuracy > 0.98 and rejection_rate < 0.01


def test_classifies_full_text_and_rejects_low_confidence_predictions(spark, labelled):
    rng = random.Random(1)
    mixed_language_text = (
        generate_text(rng, 5000, "aa") + " " + generate_text(rng, 200_000, "bb")
    )
    texts = [
        generate_text(rng, 8, "cc").upper(),
        mixed_language_text,
        "ξένη γλώσσα χωρίς λεξικό",
        None,
        "",
        "12 + 34 …",
    ]
    docs = documents(spark, texts).withColumns(
        {"score": lit("old"), "_computed": lit(1)}
    )
    rows = collect_by_id(LanguageModel.fit(labelled).identify(docs))
    predictions = [
        (rows[doc_id].lang_pred, rows[doc_id].rejected) for doc_id in range(len(texts))
    ]
    assert (
        predictions
        == [("cc", False), ("bb", False), ("aa", True)] + [("und", True)] * 3
    )
    assert all(0 <= row.score <= 1 and row["_computed"] == 1 for row in rows.values())


def test_repetitive_text_is_classified_by_distinct_words(spark, labelled):
    repetitive_text = "".join(
        f"{word} " * 300 for word in generate_text(random.Random(3), 20, "cc").split()
    )
    assert (
        LanguageModel.fit(labelled)
        .identify(documents(spark, [repetitive_text]))
        .first()
        .lang_pred
        == "cc"
    )


def test_training_sample_is_bounded_and_ignores_duplicates_and_partitioning(
    labelled, monkeypatch
):
    model = LanguageModel.fit(labelled, sample_documents=10, excerpt_bytes=100)
    assert model.dictionaries.keys() == SYLLABLES.keys()
    assert all(len(content) <= 10 * 101 for content in model.dictionaries.values())
    assert model == LanguageModel.fit(
        labelled.union(labelled).repartition(7), sample_documents=10, excerpt_bytes=100
    )
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="smaller sample"):
        LanguageModel.fit(labelled)


def test_handles_single_language_and_empty_training_sets(spark, labelled):
    docs = documents(spark, [generate_text(random.Random(2), 30, "bb")])
    prediction = (
        LanguageModel.fit(labelled.filter("lang = 'bb'")).identify(docs).first()
    )
    assert (prediction.lang_pred, prediction.rejected) == ("bb", False)
    empty_model = LanguageModel.fit(labelled.limit(0))
    assert empty_model.identify(docs).first()[2:] == ("und", 0.0, True)
    assert empty_model.identify(docs.limit(0)).collect() == []
