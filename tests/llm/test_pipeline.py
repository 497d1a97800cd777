"""Tests that each pipeline stage applies its filtering and leaves clean documents unchanged."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import create_local_df, table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def table(spark, labelled_texts):
    rows = [
        (doc_id, text, lang, None, len(text or ""))
        for doc_id, (text, lang) in enumerate(labelled_texts)
    ]
    return create_local_df(spark, rows, SCHEMA)


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        (generate_text(rng, 150, lang), lang)
        for lang in ("aa", "bb")
        for _ in range(20)
    ]
    near_duplicate = clean[0][0].upper()
    unique_text = generate_text(rng, 100)
    dirty = [
        ("12 34", "aa"),
        (None, None),
        (near_duplicate, "aa"),
        (f"{unique_text}|{clean[1][0][:300]}", "aa"),
    ]
    docs = table(spark, clean + dirty + [(clean[2][0][:200], None)])
    docs.write.parquet(table_path(str(tmp_path), "documents"))

    results, stage_df = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = materialize(stage(spark, stage_df, str(tmp_path)))
        assert stage_df.dtypes == docs.dtypes
        results.append(collect_by_id(stage_df))
    assert [sorted(result)[40:] for result in results] == [[42, 43, 44], [43, 44], [43]]
    assert (results[-1][43].text, results[-1][43].n_chars) == (
        unique_text + "|",
        len(unique_text) + 1,
    )
    assert collect_by_id(docs.filter("doc_id < 40")).items() <= results[-1].items()
    assert (
        collect_by_id(corpus_pipeline.run(spark, str(tmp_path))).keys()
        == results[-1].keys()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_extra_columns_and_empty_input(
    spark, tmp_path, name, stage
):
    rng = random.Random(1)
    docs = table(
        spark,
        [(generate_text(rng, 50), "aa") for _ in range(5)]
        + [(text, None) for text in EDGE_CASE_TEXTS],
    )
    docs = docs.union(docs).union(create_local_df(spark, [(None,) * 5], SCHEMA))
    extra_columns = (
        "score",
        "rejected",
        "removed",
        "kept_text",
        "document",
        "id",
        "fingerprint",
        "length",
    )
    docs = docs.withColumns(dict.fromkeys(extra_columns, lit("mine")))

    result = materialize(stage(spark, docs, str(tmp_path)))
    assert {row.doc_id for row in result.collect()} >= set(range(5))
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.dtypes == docs.dtypes
        assert result.select(*extra_columns).distinct().collect() == [
            ("mine",) * len(extra_columns)
        ]
    assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
