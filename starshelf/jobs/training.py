"""Train, evaluate and save the rating models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from starshelf.analytics.history import (
    TEST_PERIOD_START,
    build_rating_history,
    get_timestamped_ratings,
    with_prior_rating_stats,
)
from starshelf.concurrency import run_concurrently
from starshelf.functions.missing import replace_nans_with_nulls
from starshelf.models import forest, review_forest
from starshelf.models.categories import N_COMPONENTS
from starshelf.models.examples import (
    LABEL_COLUMN,
    N_FEATURES,
    union_train_test,
    training_set,
    prepare_valid_examples,
)
from starshelf.models.fills import UNKNOWN_TITLE, Fills
from starshelf.models.words import SkipGramConfig
from starshelf.operators.priors import with_prior_stats
from starshelf.operators.ranking import with_row_number
from starshelf.operators.skew import skew_join
from starshelf.sources.outputs import output_model, output_table
from starshelf.sources.reports import save_result
from starshelf.sources.schemas import EXAMPLES_SCHEMA
from starshelf.sources.scratch import materialize, replace_stage
from starshelf.sources.tables import create_local_df


def rating_forest(
    train: DataFrame, test: DataFrame, output_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Fit a random forest and save its test RMSE alongside a baseline that predicts the mean training label."""
    return save_result(
        _train_and_evaluate_forest(train, test, n_features), output_dir, "rating_forest"
    )


def rating_forest_tuned(
    train: DataFrame,
    test: DataFrame,
    output_dir: str,
    depths: Sequence[int] = forest.CANDIDATE_DEPTHS,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Tune tree depth on a validation split, test the best model without refitting, and save all metrics."""
    with training_set(train, n_features) as train_set:
        best = forest.select_best_depth(train_set, depths)
    metrics_df = forest.evaluate_predictions(
        forest.score(prepare_valid_examples(test, n_features), best.forest),
        train_set.mean_label,
    ).select(
        _count_literal(train_set.count, "usable_rows"),
        _count_literal(best.validation_rows, "valid_rows"),
        "test_rows",
        *[
            lit(best.errors[depth]).cast("double").alias(f"valid_rmse_depth_{depth}")
            for depth in depths
        ],
        lit(best.depth).cast("int").alias("best_depth"),
        "test_rmse",
        "baseline_rmse",
    )
    return save_result(metrics_df, output_dir, "rating_forest_tuned")


def train_and_save_forest(
    train: DataFrame, output_dir: str, n_features: int = N_FEATURES
) -> forest.Forest:
    """Fit a random forest, save it as ``forest``, and return the reloaded model, or None if no example is valid."""
    with training_set(train, n_features) as train_set:
        model = forest.fit_forest(train_set)
    if model is None:
        return None
    output_model(train.sparkSession, output_dir, "forest").save(model)
    return load_forest(train.sparkSession, output_dir)


def load_forest(spark: SparkSession, output_dir: str) -> forest.Forest:
    """Load the most recently saved random forest, or return None if there is none."""
    model_store = output_model(spark, output_dir, "forest")
    return model_store.load(PipelineModel.load) if model_store.exists() else None


def store_predictions(
    examples: DataFrame,
    model: forest.Forest,
    output_dir: str,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Score every example, overwrite the ``predictions`` table, and return it."""
    predictions_df = forest.score(
        replace_nans_with_nulls(examples), model, n_features
    ).drop("features")
    return output_table(examples.sparkSession, output_dir, "predictions").replace(
        predictions_df
    )


def rating_model_from_reviews(
    products: DataFrame,
    reviews: DataFrame,
    output_dir: str,
    test_start: float = TEST_PERIOD_START,
) -> DataFrame:
    """Engineer features, fit a random forest on a time-based train/test split, and save its test metrics.

    Writes the ``train_features`` and ``test_features`` tables, and saves the fitted pipeline as ``rating_model``.
    """
    spark = reviews.sparkSession
    history_df = build_rating_history(
        reviews, review_forest.get_product_attributes(products).drop("title")
    )
    train, test = _store_train_test_split(
        history_df,
        history_df.columns,
        test_start,
        output_dir,
        "train_features",
        "test_features",
    )
    n_train, mean_rating = train.agg(count("*"), avg(LABEL_COLUMN)).first()
    predictions_df = test.withColumn("prediction", lit(None))
    if n_train:
        model = review_forest.fit_review_forest(
            train, mean_rating, Fills.fit(products, approx=True)
        )
        output_model(spark, output_dir, "rating_model").save(model)
        predictions_df = model.transform(test)
    metrics_df = forest.evaluate_predictions(predictions_df, mean_rating).select(
        _count_literal(n_train, "train_rows"), "*"
    )
    return save_result(metrics_df, output_dir, "rating_model_from_reviews")


def assemble_examples(
    products: DataFrame,
    reviews: DataFrame,
    output_dir: str,
    test_start: float = TEST_PERIOD_START,
) -> DataFrame:
    """Write ``ml_features_train`` and ``ml_features_test`` for the random forest jobs, and return their union.

    Each example is a rated review. Its 20 features are the prior rating statistics of its product and reviewer (4),
    the product's price, rank and also-viewed list (4), its title vector (8) and its category components (4).
    """
    ratings_df, mean_rating = _materialize_ratings_with_ids(
        products, reviews, test_start
    )
    attributes_df = materialize(review_forest.get_product_attributes(products))
    product_features_df = review_forest.with_padded_vectors(
        attributes_df, review_forest.N_TITLE_FEATURES, review_forest.N_CATEGORY_FEATURES
    )
    # Join the wide product columns last, so that they are shuffled once per product rather than once per review.
    joined_df = skew_join(
        with_prior_rating_stats(ratings_df),
        product_features_df,
        "asin",
        keys_from=ratings_df,
    )
    examples = joined_df.withColumn(
        "features",
        review_forest.feature_array(mean_rating, Fills.fit(products, approx=True)),
    )
    train, test = _store_train_test_split(
        examples,
        EXAMPLES_SCHEMA.names,
        test_start,
        output_dir,
        "ml_features_train",
        "ml_features_test",
    )
    return union_train_test(train, test)


def compare_feature_sets(
    products: DataFrame,
    reviews: DataFrame,
    output_dir: str,
    test_start: float = TEST_PERIOD_START,
) -> DataFrame:
    """Train a random forest on each feature set and on all of them combined, and save the test RMSEs.

    The sets are the product's prior ``ratings``, its ``catalog`` attributes, its ``title`` vector and its
    ``category`` components. Models are trained on the reviews before ``test_start`` and evaluated on the rest.
    """
    ratings_df, mean_rating = _materialize_ratings_with_ids(
        products, reviews, test_start
    )
    attributes_df = materialize(
        review_forest.get_product_attributes(products).fillna({"title": UNKNOWN_TITLE})
    )
    product_features_df = review_forest.with_padded_vectors(
        attributes_df, SkipGramConfig.size, N_COMPONENTS
    )
    history_df = with_prior_stats(
        ratings_df, "unix_review_time", LABEL_COLUMN, product="asin"
    )
    joined_df = replace_stage(
        ratings_df,
        skew_join(history_df, product_features_df, "asin", keys_from=ratings_df),
    )
    feature_sets = review_forest.feature_sets(mean_rating, Fills.fit(products))
    is_train = col("unix_review_time") < test_start

    def evaluate_feature_set(name: str) -> tuple:
        features, n_features = feature_sets[name]
        examples = joined_df.withColumn("features", features)
        train, test = (
            examples.filter(predicate).select(*EXAMPLES_SCHEMA.names)
            for predicate in (is_train, ~is_train)
        )
        return (
            name,
            n_features,
            *_train_and_evaluate_forest(train, test, n_features).first(),
        )

    metrics_schema = (
        "train_rows bigint, test_rows bigint, baseline_rmse double, test_rmse double"
    )
    schema = f"feature_set string, n_features int, {metrics_schema}"
    results_df = create_local_df(
        joined_df.sparkSession,
        run_concurrently(
            joined_df.sparkSession,
            evaluate_feature_set,
            feature_sets,
            len(feature_sets),
        ),
        schema,
    )
    return save_result(results_df, output_dir, "feature_set_comparison")


def _train_and_evaluate_forest(
    train: DataFrame, test: DataFrame, n_features: int
) -> DataFrame:
    with training_set(train, n_features) as train_set:
        model = forest.fit_forest(train_set)
    metrics_df = forest.evaluate_predictions(
        forest.score(prepare_valid_examples(test, n_features), model),
        train_set.mean_label,
    )
    return metrics_df.select(_count_literal(train_set.count, "train_rows"), "*")


def _materialize_ratings_with_ids(
    products: DataFrame, reviews: DataFrame, test_start: float
) -> tuple[DataFrame, float | None]:
    """Return the timestamped ratings, materialized with a partition-independent ``row_id``, and their training mean."""
    timestamped_df = materialize(
        get_timestamped_ratings(reviews, products.select("asin"))
    )
    ratings_df = replace_stage(
        timestamped_df, with_row_number(timestamped_df, "row_id")
    )
    return (
        ratings_df,
        ratings_df.filter(col("unix_review_time") < test_start)
        .agg(avg(LABEL_COLUMN))
        .first()[0],
    )


def _store_train_test_split(
    df: DataFrame,
    columns: Sequence[str],
    test_start: float,
    output_dir: str,
    train_name: str,
    test_name: str,
) -> tuple[DataFrame, DataFrame]:
    """Split the rows at ``test_start`` and write the train and test tables, evaluating the input only once."""
    train_table, test_table = (
        output_table(df.sparkSession, output_dir, name)
        for name in (train_name, test_name)
    )
    flagged_df = df.select(
        *columns, (col("unix_review_time") < test_start).alias("is_early")
    )
    test_df = train_table.replace_sifted(flagged_df, col("is_early"), columns)
    return train_table.read(), test_table.replace(test_df.select(*columns))


def _count_literal(value: int, name: str) -> Column:
    return lit(value).cast("bigint").alias(name)
