"""Tests for rating models: held-out accuracy, data splits, model persistence and the job suite."""

import json
import math
import operator
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit, when

from starshelf.analytics.history import build_rating_history
from starshelf.jobs import suite, training
from starshelf.models import forest, review_forest
from starshelf.models.examples import (
    VECTOR_COLUMN,
    assign_validation_split,
    training_set,
    prepare_valid_examples,
)
from starshelf.models.fills import Fills
from starshelf.models.tree import summarize_tree_leaves
from starshelf.plans import models, ratings
from starshelf.sources.outputs import output_model, output_table
from starshelf.sources.tables import load, load_validated, load_products_and_reviews
from tests.compare import assert_rows
from tests.samples import INVALID_EXAMPLES, make_examples, table


@pytest.fixture
def data_dir(data_folders):
    return data_folders["sf0.01"]


def make_examples_df(spark, rows):
    return table(spark, "ml_features_train", rows)


def load_features_and_labels(spark, data_dir, table_name):
    rows = prepare_valid_examples(load(spark, data_dir, table_name)).collect()
    return np.array([row["features"] for row in rows]), np.array(
        [row["overall"] for row in rows]
    )


def test_only_complete_labelled_examples_are_valid(spark):
    assert_rows(
        prepare_valid_examples(
            make_examples_df(spark, make_examples(2, 0) + INVALID_EXAMPLES)
        ).select("row_id"),
        [(0,), (1,)],
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_validation_split_is_unbiased_and_independent_of_partitioning(
    spark, data_folders, scale
):
    df = load(spark, data_folders[scale], "ml_features_train")
    split_df = models.train_validation_split(spark, data_folders[scale])
    assert_rows(
        assign_validation_split(df.repartition(7).sortWithinPartitions(desc("row_id"))),
        split_df.collect(),
    )
    assert not assign_validation_split(df, seed=1).exceptAll(split_df).isEmpty()
    pdf = df.drop("features").join(split_df, "row_id").toPandas()
    lower_half = pdf[pdf["row_id"] <= pdf["row_id"].median()]
    for group in [pdf, lower_half, *[group for _, group in pdf.groupby("overall")]]:
        assert abs(
            (group["side"] == "train").sum() - 0.75 * len(group)
        ) <= 2 * math.sqrt(len(group))


def test_forest_beats_mean_baseline_and_saved_model_reproduces_rmse(
    spark, data_dir, tmp_path
):
    (_, y_train), (_, y_test) = (
        load_features_and_labels(spark, data_dir, f"ml_features_{split}")
        for split in ("train", "test")
    )
    result = models.rating_forest(spark, data_dir, tmp_path).first()
    assert result[:3] == (
        len(y_train),
        len(y_test),
        pytest.approx(np.sqrt(np.mean((y_test - y_train.mean()) ** 2))),
    )
    assert 0 < result["test_rmse"] <= 0.85 * result["baseline_rmse"]
    assert json.loads((tmp_path / "rating_forest.json").read_text()) == [
        result.asDict()
    ]

    predictions = models.rating_predictions(spark, data_dir, tmp_path)
    assert predictions.count() == load(spark, data_dir, "ml_features_test").count()
    assert predictions.agg(forest.rmse(col("prediction"))).first()[0] == pytest.approx(
        result["test_rmse"]
    )


def test_seeded_forest_is_independent_of_row_order_and_partitioning(spark, tmp_path):
    train_rows = make_examples(8500, seed=0)
    test_df = make_examples_df(spark, make_examples(100, seed=1))
    first = training.rating_forest(
        make_examples_df(spark, train_rows), test_df, tmp_path
    )
    second = training.rating_forest(
        make_examples_df(spark, train_rows[::-1]).repartition(5), test_df, tmp_path
    )
    assert_rows(second, first.collect())


def test_scoring_requires_features_but_not_labels(spark, data_folders):
    rows = {
        row["row_id"]: row
        for row in models.rating_predictions(spark, data_folders["awkward"]).collect()
    }
    assert {row_id for row_id, row in rows.items() if not row["scored"]} == set(
        range(-6, 0)
    )
    assert all(
        1 <= row["prediction"] <= 5 if row["scored"] else row["prediction"] is None
        for row in rows.values()
    )
    assert rows[-7][1:] == rows[-8][1:]


def test_tuning_evaluates_forest_with_lowest_validation_rmse(spark, data_dir):
    result = models.rating_forest_tuned(spark, data_dir).first()
    rmse_by_depth = {
        depth: result[f"valid_rmse_depth_{depth}"] for depth in (5, 7, 9, 12)
    }
    assert result["best_depth"] == min(rmse_by_depth, key=rmse_by_depth.get)
    assert all(
        0 < rmse <= 0.9 * result["baseline_rmse"] for rmse in rmse_by_depth.values()
    )
    assert 0 < result["test_rmse"] <= 0.85 * result["baseline_rmse"]
    assert abs(result["valid_rows"] - result["usable_rows"] / 4) <= 2 * math.sqrt(
        result["usable_rows"]
    )


def test_validation_rows_do_not_leak_into_selected_forest(spark, tmp_path):
    df = make_examples_df(spark, make_examples(200, seed=0))
    labelled_df = df.join(assign_validation_split(df), "row_id").withColumn(
        "overall", when(col("side") == "train", 1.0).otherwise(5.0)
    )
    result = training.rating_forest_tuned(
        labelled_df, df.withColumn("overall", lit(1.0)), tmp_path, [7, 5]
    )
    assert_rows(
        result.select("valid_rmse_depth_7", "best_depth", "test_rmse"), [(4.0, 5, 0.0)]
    )


def test_every_example_matches_exactly_one_leaf_rule(spark, data_dir):
    (x_train, y_train), (x_test, y_test) = (
        load_features_and_labels(spark, data_dir, f"ml_features_{split}")
        for split in ("train", "test")
    )
    leaves = models.rating_tree(spark, data_dir).collect()

    def matches_rule(rule, features):
        conditions = [condition.split() for condition in rule.split(" and ")]
        comparators = {"<=": operator.le, ">": operator.gt}
        return np.all(
            [
                comparators[op](features[:, int(feature[1:])], float(threshold))
                for feature, op, threshold in conditions
            ],
            axis=0,
        )

    assert (
        sorted(leaf["leaf"] for leaf in leaves) == list(range(len(leaves)))
        and len(leaves) <= 32
    )
    assert (
        sum(matches_rule(leaf["rule"], np.vstack([x_train, x_test])) for leaf in leaves)
        == 1
    ).all()
    for leaf in leaves:
        leaf_y_train = y_train[matches_rule(leaf["rule"], x_train)]
        leaf_y_test = y_test[matches_rule(leaf["rule"], x_test)]
        assert leaf[2:] == pytest.approx(
            (
                len(leaf_y_train),
                leaf_y_train.mean(),
                len(leaf_y_test),
                ((leaf_y_test - leaf_y_train.mean()) ** 2).sum(),
            )
        )
    assert (
        sum(leaf["test_squared_error"] for leaf in leaves)
        <= 0.8 * ((y_test - y_train.mean()) ** 2).sum()
    )


def test_single_example_yields_single_leaf_and_no_best_depth(spark, tmp_path):
    df = make_examples_df(spark, [{**make_examples(1, seed=0)[0], "overall": 4.0}])
    assert_rows(summarize_tree_leaves(df, df), [(0, "", 1, 4.0, 1, 0.0)])
    assert training.rating_forest_tuned(df, df, tmp_path).first()[-3:] == (
        None,
        None,
        0.0,
    )


@pytest.mark.parametrize("n_examples", [1, 2, 3])
def test_predictions_stay_within_label_range_for_tiny_training_sets(
    spark, tmp_path, n_examples
):
    df = make_examples_df(
        spark, [{**row, "overall": 4.0} for row in make_examples(n_examples, seed=0)]
    )
    assert training.rating_forest(df, df, tmp_path).first()["test_rmse"] == 0.0


@pytest.mark.parametrize("n_examples", [2, 29, 30])
def test_forest_bootstraps_and_predicts_within_label_range_across_training_sizes(
    spark, n_examples
):
    labelled_rows = [
        {**row, "overall": 4.0 + row["row_id"] % 2}
        for row in make_examples(n_examples, seed=0)
    ]
    with training_set(make_examples_df(spark, labelled_rows)) as train_set:
        model = forest.fit_forest(train_set)
    assert forest.get_forest_model(model).getBootstrap()
    assert all(
        4 < row.prediction < 5
        for row in forest.score(
            make_examples_df(spark, make_examples(50, 1)), model
        ).collect()
    )


def test_training_supports_custom_feature_count(spark, tmp_path):
    extended_features = concat("features", F.slice("features", 1, 10))
    train_df, test_df = (
        make_examples_df(spark, make_examples(300, seed)).withColumn(
            "features", extended_features
        )
        for seed in (0, 1)
    )
    result = training.rating_forest(train_df, test_df, tmp_path, n_features=30).first()
    assert result[:2] == (300, 300) and result["test_rmse"] < result["baseline_rmse"]
    assert (
        training.rating_forest_tuned(
            train_df, test_df, tmp_path, [3], n_features=30
        ).first()["usable_rows"]
        == 300
    )


def test_feature_importance_sums_gains_across_trees(spark, tmp_path):
    df = make_examples_df(spark, make_examples(300, seed=0))
    with training_set(df) as train_set:
        model = forest.fit_forest(train_set)
    forest.get_forest_model(model).save(str(tmp_path / "trees"))
    splits = (
        spark.read.parquet(str(tmp_path / "trees" / "data"))
        .select("nodeData.*")
        .where("leftChild >= 0")
    )
    gains = np.zeros(20)
    for node in splits.collect():
        gains[node["split"].featureIndex] += node.gain * node.impurityStats[0]
    importances = [
        row.importance for row in sorted(forest.feature_importance(df, model).collect())
    ]
    assert importances == pytest.approx(gains / gains.sum())


def test_most_correlated_feature_has_highest_importance(spark, data_dir):
    features, labels = load_features_and_labels(spark, data_dir, "ml_features_train")
    rows = sorted(models.forest_feature_importance(spark, data_dir).collect())
    feature_indices, correlations, importances = np.array(rows).T
    assert feature_indices.tolist() == list(range(20))
    assert correlations == pytest.approx(np.corrcoef(features.T, labels)[-1, :-1])
    assert importances.sum() == pytest.approx(1) and importances.min() >= 0
    assert importances.argmax() == np.abs(correlations).argmax()


def test_empty_input_yields_zero_counts_and_null_metrics(spark, data_folders, tmp_path):
    empty_dir = data_folders["empty"]
    assert_rows(models.rating_forest(spark, empty_dir, tmp_path), [(0, 0, None, None)])
    assert (
        json.loads((tmp_path / "rating_forest.json").read_text())[0]["test_rmse"]
        is None
    )
    assert_rows(models.rating_forest_tuned(spark, empty_dir), [(0, 0, 0, *[None] * 7)])
    assert_rows(
        models.rating_model_from_reviews(spark, empty_dir), [(0, 0, None, None)]
    )
    assert_rows(
        models.forest_feature_importance(spark, empty_dir),
        [(n, None, 0.0) for n in range(20)],
    )
    assert_rows(
        models.run_all_tasks(spark, empty_dir).drop("result_json"),
        [(name, 0) for name in suite.JOB_SPECS],
    )
    for query in (
        models.rating_tree,
        models.rating_predictions,
        models.rating_feature_vectors,
    ):
        assert query(spark, empty_dir).isEmpty()


def test_counts_test_rows_when_training_set_is_empty(spark, data_folders):
    bare_dir = data_folders["bare"]
    assert_rows(models.rating_forest(spark, bare_dir), [(0, 1, None, None)])
    assert_rows(models.rating_model_from_reviews(spark, bare_dir), [(0, 1, None, None)])
    assert_rows(
        models.rating_predictions(spark, bare_dir).select("scored", "prediction"),
        [(True, None)],
    )
    assert (
        prepare_valid_examples(models.rating_feature_vectors(spark, bare_dir)).count()
        == 1
    )


@pytest.mark.parametrize(
    ("folder", "max_ratio"), [("sf0.01", 0.97), ("awkward", math.inf)]
)
def test_review_model_is_saved_with_feature_pipeline(
    spark, data_folders, tmp_path, folder, max_ratio
):
    result = models.rating_model_from_reviews(
        spark, data_folders[folder], tmp_path
    ).first()
    n_eligible = ratings.review_feature_table(spark, data_folders[folder]).count()
    assert result["train_rows"] + result["test_rows"] == n_eligible
    assert result["test_rmse"] <= max_ratio * result["baseline_rmse"]
    pipeline = output_model(spark, tmp_path, "rating_model").load(PipelineModel.load)
    rescored_df = pipeline.transform(
        output_table(spark, tmp_path, "test_features").read()
    )
    assert rescored_df.agg(forest.rmse(col("prediction"))).first()[0] == pytest.approx(
        result["test_rmse"]
    )


@pytest.mark.parametrize(
    ("folder", "max_ratio"), [("sf0.01", 0.97), ("awkward", math.inf)]
)
def test_forest_trains_on_assembled_examples(
    spark, data_folders, tmp_path, folder, max_ratio
):
    assembled_df = models.rating_feature_vectors(spark, data_folders[folder], tmp_path)
    n_eligible = ratings.review_feature_table(spark, data_folders[folder]).count()
    assert (
        assembled_df.count()
        == assembled_df.select("row_id").distinct().count()
        == n_eligible
    )
    split_dfs = [
        load_validated(spark, str(tmp_path / name), name)
        for name in ("ml_features_train", "ml_features_test")
    ]
    result = training.rating_forest(*split_dfs, tmp_path).first()
    assert result["train_rows"] + result["test_rows"] == n_eligible
    assert result["test_rmse"] <= max_ratio * result["baseline_rmse"]


def test_high_cardinality_categories_get_distinct_encodings(spark):
    products = table(
        spark,
        "products",
        [{"asin": f"P{n}", "categories": [[f"C{n}"]]} for n in range(100)],
    )
    reviews = [
        {"asin": f"P{n}", "overall": 1.0 + n % 5, "unix_review_time": 0.0}
        for n in range(100)
    ]
    train_df = build_rating_history(
        table(spark, "reviews", reviews), review_forest.get_product_attributes(products)
    )
    model = review_forest.fit_review_forest(train_df, 3.0, Fills(None, None))
    assert (
        len({row[VECTOR_COLUMN][-1] for row in model.transform(train_df).collect()})
        == 100
    )


def test_row_ids_and_review_model_are_independent_of_partitioning(
    spark, data_dir, tmp_path
):
    def run_with_partitions(n_partitions):
        session = spark.newSession()
        output_dir = tmp_path / str(n_partitions)
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        products, reviews = load_products_and_reviews(session, data_dir)
        reviews = reviews.repartition(n_partitions)
        assembled_df = training.assemble_examples(products, reviews, output_dir)
        rows = assembled_df.select(
            "row_id", "overall", F.slice("features", 1, 4)
        ).collect()
        return (
            sorted(rows),
            training.rating_model_from_reviews(products, reviews, output_dir).first()[
                "test_rmse"
            ],
        )

    (rows, rmse), (other_rows, other_rmse) = run_with_partitions(
        2
    ), run_with_partitions(5)
    assert rows == other_rows and [row.row_id for row in rows] == list(range(len(rows)))
    assert rmse == pytest.approx(other_rmse, rel=1e-9)


def test_feature_sets_are_compared_on_the_same_reviews(
    spark, data_folders, data_dir, tmp_path
):
    rows = models.feature_set_comparison(spark, data_dir, tmp_path).collect()
    assert [row[:2] for row in rows] == [
        ("ratings", 2),
        ("catalog", 4),
        ("title", 16),
        ("category", 15),
        ("all", 37),
    ]
    assert {row.train_rows + row.test_rows for row in rows} == {
        ratings.review_feature_table(spark, data_dir).count()
    }
    assert all(row.test_rmse <= 0.97 * row.baseline_rmse for row in (rows[0], rows[-1]))
    assert json.loads((tmp_path / "feature_set_comparison.json").read_text()) == [
        row.asDict() for row in rows
    ]
    for folder, test_rows in (("empty", 0), ("bare", 1)):
        results = models.feature_set_comparison(spark, data_folders[folder]).collect()
        assert [row[2:] for row in results] == [(0, test_rows, None, None)] * 5


def test_resumed_suite_runs_only_unfinished_jobs(
    spark, data_folders, tmp_path, monkeypatch
):
    def fail(*_, **options):
        raise RuntimeError("stopped")

    def run_with_failing_jobs(job_names):
        with monkeypatch.context() as patch:
            for name in job_names:
                patch.setitem(
                    suite.JOB_SPECS, name, replace(suite.JOB_SPECS[name], run=fail)
                )
            return models.run_all_tasks(
                spark, data_folders["sf0.001"], tmp_path, ["kettle"]
            ).collect()

    with pytest.raises(RuntimeError, match="stopped"):
        run_with_failing_jobs(["title_synonyms"])
    assert not (tmp_path / "title_synonyms.json").exists()
    rows = run_with_failing_jobs(suite.JOB_SPECS.keys() - {"title_synonyms"})
    totals = {row["task"]: row["count_total"] for row in rows}
    assert totals.keys() == suite.JOB_SPECS.keys() and all(
        json.loads(row["result_json"]) for row in rows
    )
    assert (totals["imputation_stats"], totals["title_synonyms"]) == (120, 400)
    assert {
        row["word"]
        for row in json.loads((tmp_path / "title_synonyms.json").read_text())
    } == {"kettle"}
    for folder, probe_words in (("sf0.01", ["kettle"]), ("sf0.001", ["rice"])):
        with pytest.raises(ValueError, match="other inputs"):
            models.run_all_tasks(spark, data_folders[folder], tmp_path, probe_words)
