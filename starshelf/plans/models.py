"""Queries that train, evaluate and explain rating models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starshelf.jobs import suite, training
from starshelf.jobs.summaries import PROBE_WORDS
from starshelf.models import forest
from starshelf.models.examples import (
    N_FEATURES,
    union_train_test,
    assign_validation_split,
    training_set,
)
from starshelf.models.tree import summarize_tree_leaves
from starshelf.operators.profiling import summarize_vectors
from starshelf.sources.scratch import resolve_output_dir
from starshelf.sources.tables import load, load_products_and_reviews, table_path


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training example to the training (75%) or validation split."""
    return assign_validation_split(load(spark, data_dir, "ml_features_train"))


def rating_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit a random forest on precomputed features and save its test error."""
    return training.rating_forest(
        *_load_train_test(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        n_features
    )


def rating_forest_tuned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Tune the random forest's depth on a validation split and save the validation and test errors."""
    output_dir = resolve_output_dir(spark, output_dir)
    return training.rating_forest_tuned(
        *_load_train_test(spark, data_dir), output_dir, n_features=n_features
    )


def rating_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train and save a random forest, then write the saved model's predictions for the test set."""
    train, test = _load_train_test(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    model = training.train_and_save_forest(train, output_dir, n_features)
    return training.store_predictions(test, model, output_dir, n_features)


def rating_tree(
    spark: SparkSession, data_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Return the decision rules of a single regression tree, with each leaf's prediction and test error."""
    return summarize_tree_leaves(
        *_load_train_test(spark, data_dir), n_features=n_features
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Compute random forest feature importances and each feature's correlation with the label."""
    train = load(spark, data_dir, "ml_features_train")
    with training_set(train, n_features) as examples:
        return forest.feature_importance(train, forest.fit_forest(examples), n_features)


def feature_vector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature statistics for the training and test sets to reveal drift between them."""
    return summarize_vectors(
        union_train_test(*_load_train_test(spark, data_dir)), "features", ["dataset"]
    )


def rating_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save training and test examples from reviews, products, titles and categories."""
    products, reviews = load_products_and_reviews(spark, data_dir)
    return training.assemble_examples(
        products, reviews, resolve_output_dir(spark, output_dir)
    )


def rating_model_from_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model from raw reviews and products, and evaluate it on later reviews."""
    products, reviews = load_products_and_reviews(spark, data_dir)
    return training.rating_model_from_reviews(
        products, reviews, resolve_output_dir(spark, output_dir)
    )


def feature_set_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the test errors of random forests trained on each feature group and on all features."""
    products, reviews = load_products_and_reviews(spark, data_dir)
    return training.compare_feature_sets(
        products, reviews, resolve_output_dir(spark, output_dir)
    )


def run_all_tasks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    probe_words: Sequence[str] = PROBE_WORDS,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Run or resume the six feature jobs and the two random forest jobs."""
    input_paths = {name: table_path(data_dir, name) for name in suite.INPUT_NAMES}
    return suite.run_all(
        spark,
        input_paths,
        resolve_output_dir(spark, output_dir),
        probe_words,
        n_features,
    )


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "ml_features_train"), load(
        spark, data_dir, "ml_features_test"
    )
