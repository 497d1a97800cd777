"""Test word vectors and title embeddings, and validate nearest-neighbor search against brute force."""

import json

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import array, concat, concat_ws, lead, posexplode

from starshelf.models import words
from starshelf.operators.neighbors import approximate_neighbors, exact_neighbors
from starshelf.plans import encodings
from starshelf.plans.encodings_sql import TITLE_TOKENS, TITLE_VOCABULARY
from starshelf.sources.outputs import output_table
from starshelf.sources.tables import load, create_local_df
from tests.compare import assert_matches_sql, assert_rows, connect
from tests.samples import table

WORD_VECTORS = "word string, vector array<double>"


def normalize_vectors(vectors):
    matrix = np.array(list(vectors))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def create_titles_df(spark, titles):
    return table(
        spark,
        "product_processed",
        [{"asin": f"P{i}", "title": title} for i, title in enumerate(titles)],
    )


@pytest.fixture(scope="module")
def trained(spark, data_folders, tmp_path_factory):
    """Run the synonym job on 40,000 titles and return its output directory."""
    output_dir = tmp_path_factory.mktemp("words")
    encodings.title_synonyms(
        spark,
        data_folders["sf0.1"],
        output_dir,
        ["piano", "rice", "laptop", "no such word"],
    )
    return output_dir


def test_every_vocabulary_word_gets_a_vector(spark, data_folders, trained):
    model_df = output_table(spark, trained, "word_vectors").read()
    sql = f"SELECT word, n_occurrences FROM ({TITLE_VOCABULARY})"
    assert_matches_sql(model_df.drop("vector"), sql, data_folders["sf0.1"])
    vectors = np.array([row["vector"] for row in model_df.collect()])
    assert (
        vectors.shape[1] == 16
        and np.isfinite(vectors).all()
        and vectors.any(axis=1).all()
    )


def test_synonyms_share_query_word_category(data_folders, trained):
    sql = f"SELECT token, mode(category) FROM ({TITLE_TOKENS}) JOIN product_processed USING (asin) GROUP BY token"
    top_category = dict(connect(data_folders["sf0.1"]).sql(sql).fetchall())
    saved = json.loads((trained / "title_synonyms.json").read_text())
    matches, (oov_row,) = [row for row in saved if row["rank"]], [
        row for row in saved if not row["rank"]
    ]
    assert (
        len(matches) == 30
        and sum(
            top_category[row["word"]] == top_category[row["synonym"]] for row in matches
        )
        >= 15
    )
    assert (oov_row["word"], oov_row["synonym"], oov_row["similarity"]) == (
        "no such word",
        None,
        None,
    )
    assert {row["count_total"] for row in saved} == {40_000}


def test_synonyms_and_word_neighbors_match_brute_force(spark, trained):
    model_df = output_table(spark, trained, "word_vectors").read()
    vectors = dict(model_df.select("word", "vector").collect())
    word_index = {word: i for i, word in enumerate(vectors)}
    cosines = (
        normalize_vectors(vectors.values()) @ normalize_vectors(vectors.values()).T
    )
    np.fill_diagonal(cosines, -9)
    neighbors = words.find_word_neighbors(model_df).drop("word_vector").collect()
    assert len({row[:2] for row in neighbors}) == len(neighbors) == 10 * len(vectors)
    for word, rank, neighbor, similarity in (
        neighbors + words.find_synonyms(model_df, ["piano", ""]).collect()
    ):
        row = cosines[word_index[word]]
        assert [row[word_index[neighbor]], np.sort(row)[-rank]] == pytest.approx(
            [similarity] * 2, abs=1e-5
        )


def test_similar_titles_meet_recall_threshold(spark, trained):
    embeddings_df = output_table(spark, trained, "title_vectors").read()
    result = words.find_similar_titles(embeddings_df).toArrow().to_pydict()
    assert (
        len(set(result["asin"]))
        == len(result["asin"])
        == embeddings_df.filter("n_known > 0").count()
    )
    vectors = normalize_vectors(result["title_vector"])
    asin_index = {asin: i for i, asin in enumerate(result["asin"])}
    neighbor_indices = np.array(
        [[asin_index[asin] for asin in neighbors] for neighbors in result["neighbors"]]
    )
    similarities = np.array(result["similarities"])
    assert all(len({i, *indices}) == 6 for i, indices in enumerate(neighbor_indices))
    assert (
        np.abs(
            np.einsum("nd,nkd->nk", vectors, vectors[neighbor_indices]) - similarities
        ).max()
        < 1e-5
    )
    assert (np.diff(similarities) <= 0).all()
    # Each product matches itself, so its fifth-nearest neighbor has the sixth-highest similarity.
    kth_similarity = np.concatenate(
        [
            np.partition(batch @ vectors.T, -6)[:, -6].copy()
            for batch in np.array_split(vectors, 40)
        ]
    )
    assert (similarities >= kth_similarity[:, None] - 0.02).mean() >= 0.98


def test_similar_titles_meet_recall_threshold_on_400k_titles(
    spark, data_folders, trained
):
    # Generate longer synthetic titles by concatenating each title with each of the next ten in its category.
    category_window = Window.partitionBy("category").orderBy("asin")
    next_titles = array(
        *[
            lead("title", offset, "unknown").over(category_window)
            for offset in range(1, 11)
        ]
    )
    products_df = load(spark, data_folders["sf0.1"], "product_processed").withColumn(
        "partners", next_titles
    )
    synthetic_df = (
        products_df.repartition(8)
        .select("*", posexplode("partners"))
        .select(
            concat("asin", "pos").alias("asin"),
            concat_ws(" ", "title", "col").alias("title"),
        )
    )
    model_df = output_table(spark, trained, "word_vectors").read()
    result = words.find_similar_titles(
        words.embed_titles(synthetic_df, model_df)
    ).toArrow()
    assert result.num_rows > 390_000

    vectors, similarities = (
        np.stack(result[name].to_numpy()) for name in ("title_vector", "similarities")
    )
    vectors = normalize_vectors(vectors).astype(np.float32)
    query_indices = np.random.default_rng(0).choice(len(vectors), 1000)
    kth_similarity = np.array(
        [np.partition(vectors @ vectors[i], -6)[-6] for i in query_indices]
    )
    assert (
        similarities[query_indices] >= kth_similarity[:, None] - 0.02
    ).mean() >= 0.98


def test_saved_model_reproduces_title_embeddings(spark, data_folders, trained):
    saved_df = output_table(spark, trained, "title_vectors").read()
    recomputed_df = encodings.title_vectors(
        spark, data_folders["sf0.1"], model_dir=trained
    )
    assert (
        recomputed_df.count() == saved_df.count()
        and recomputed_df.exceptAll(saved_df).isEmpty()
    )


def test_same_category_titles_have_higher_similarity(spark, data_folders, trained):
    embeddings_df = (
        output_table(spark, trained, "title_vectors").read().filter("n_known > 0")
    )
    rows = embeddings_df.join(
        load(spark, data_folders["sf0.1"], "product_processed"), "asin"
    ).take(2000)
    vectors = normalize_vectors(row["title_vector"] for row in rows)
    categories = np.array([row["category"] for row in rows])
    cosines = vectors @ vectors.T
    same_category = categories[:, None] == categories
    assert cosines[same_category].mean() > cosines[~same_category].mean() + 0.05


def test_titles_are_embedded_without_a_shuffle(spark, data_folders, trained):
    plan = (
        encodings.title_vectors(spark, data_folders["sf0.1"], trained)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Exchange" not in plan.toString()


def test_oversized_model_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(words, "MAX_WEIGHTS", 3)
    model_df = create_local_df(
        spark, [("a", [1.0, 0.0]), ("b", [0.0, 1.0])], WORD_VECTORS
    )
    with pytest.raises(ValueError, match="too large"):
        words.embed_titles(create_titles_df(spark, ["a"]), model_df, size=2)


@pytest.mark.parametrize("cores", [2, 200])
def test_training_partitions_scale_with_token_count_not_cluster_size(
    spark, monkeypatch, cores
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    assert [
        words.SkipGramConfig().estimator(n).getNumPartitions()
        for n in (10**3, 10**7, 10**10)
    ] == [4, 20, 201]
    assert (
        words.SkipGramConfig(n_partitions=7).estimator(10**10).getNumPartitions() == 7
    )


def test_out_of_vocabulary_tokens_count_as_zero_vectors(spark):
    model_df = create_local_df(
        spark,
        [("red", [1.0, 0.0]), ("piano", [0.0, 4.0]), ("", [8.0, 8.0])],
        WORD_VECTORS,
    )
    embeddings_df = words.embed_titles(
        create_titles_df(spark, ["Red PIANO red old", "old", "", None]),
        model_df,
        size=2,
    )
    expected = [
        ("P0", 4, 3, [0.5, 1.0]),
        ("P1", 1, 0, [0.0, 0.0]),
        ("P2", 1, 1, [8.0, 8.0]),
        ("P3", 0, 0, None),
    ]
    assert_rows(embeddings_df, expected)


@pytest.mark.parametrize("n_copies", [0, 1, 3, 300])
def test_duplicate_titles_are_neighbors(spark, n_copies):
    model_df = create_local_df(spark, [("unknown", [1.0, 2.0])], WORD_VECTORS)
    embeddings_df = words.embed_titles(
        create_titles_df(spark, ["unknown"] * n_copies + ["rare", None]),
        model_df,
        size=2,
    )
    rows = words.find_similar_titles(embeddings_df).collect()
    assert len(rows) == n_copies
    for row in rows:
        assert (
            len(set(row["neighbors"]) - {row["asin"]})
            == len(row["neighbors"])
            == min(5, n_copies - 1)
        )


@pytest.mark.parametrize(
    "titles", [[], [None], ["rare words"], ["lonely"] * 100, ["lonely lonely x"] * 50]
)
def test_handles_empty_and_single_word_vocabularies(spark, titles):
    products_df = create_titles_df(spark, titles)
    model_df = words.fit_word_vectors(products_df)
    assert [any(row["vector"]) for row in model_df.collect()] == [True] * (
        len(titles) > 1
    )
    assert words.embed_titles(products_df, model_df).count() == len(titles)
    assert words.find_word_neighbors(model_df).isEmpty()
    placeholders = [("lonely", 0, None, None)] if model_df.isEmpty() else []
    assert_rows(words.find_synonyms(model_df, ["lonely", "lonely"]), placeholders)


def test_named_queries_handle_edge_case_titles(spark, data_folders):
    data_dir = data_folders["awkward"]
    n_words = encodings.title_word_vectors(spark, data_dir).count()
    assert (
        encodings.word_neighbors(spark, data_dir).count()
        == n_words * min(10, n_words - 1)
        > 0
    )
    embeddings_df = encodings.title_vectors(spark, data_dir)
    assert (
        encodings.similar_titles(spark, data_dir).count()
        == embeddings_df.filter("n_known > 0").count()
        > 0
    )


@pytest.mark.parametrize(
    ("search", "min_recall"), [(exact_neighbors, 1.0), (approximate_neighbors, 0.9)]
)
def test_tiled_neighbor_search_meets_recall_threshold(spark, search, min_recall):
    vectors = np.random.default_rng(0).normal(size=(600, 6))
    points_df = create_local_df(
        spark, enumerate(vectors.tolist()), "id int, vector array<double>"
    )
    actual_ids = dict(
        search(points_df, points_df, 4, tile_rows=40)
        .select("id", "matches.id")
        .collect()
    )
    expected_ids = np.argsort(
        -normalize_vectors(vectors) @ normalize_vectors(vectors).T
    )[:, :4]
    assert all(len(set(actual_ids[i])) == 4 for i in range(600))
    assert (
        np.mean(
            [len(set(actual_ids[i]) & set(expected_ids[i])) / 4 for i in range(600)]
        )
        >= min_recall
    )
