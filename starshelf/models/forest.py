"""Random forest regression for rating prediction: training, depth tuning, scoring and feature importance.

A forest is a standard MLlib pipeline of the model and one SQL stage, so it can be loaded without this package.
Without valid training examples there is no model. Functions then return or accept None, and error metrics are null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    lit,
    posexplode,
    sqrt,
    when,
)

from starshelf.concurrency import run_concurrently
from starshelf.functions.vectors import is_complete_vector
from starshelf.models import SEED
from starshelf.models.examples import (
    LABEL_COLUMN,
    N_FEATURES,
    VECTOR_COLUMN,
    TrainingSet,
    is_validation_row,
    prepare_valid_examples,
)
from starshelf.operators.correlation import correlation
from starshelf.sources.tables import create_local_df

N_TREES = 20
DEFAULT_DEPTH = 5
CANDIDATE_DEPTHS = (5, 7, 9, 12)

Forest = PipelineModel | None


def fit_forest(
    training: TrainingSet, depth: int = DEFAULT_DEPTH, seed: int = SEED
) -> Forest:
    """Fit a random forest on bootstrap samples, with predictions clamped to the training label range.

    An MLlib tree predicts 0 if its bootstrap sample is empty. The trees are therefore trained on mean-centred
    labels, and the final stage adds the mean back.
    """
    if not training.count:
        return None
    regressor = RandomForestRegressor(
        featuresCol=VECTOR_COLUMN,
        labelCol=LABEL_COLUMN,
        predictionCol="deviation",
        numTrees=N_TREES,
        maxDepth=depth,
        seed=seed,
        # Cache each example's node ID to avoid sending deep trees to the executors at every level.
        cacheNodeIds=depth > DEFAULT_DEPTH,
    )
    model = regressor.fit(
        training.rows.withColumn(LABEL_COLUMN, col(LABEL_COLUMN) - training.mean_label)
    )
    rating_sql = f"least(greatest(deviation + {training.mean_label!r}D, {training.min_label!r}D), {training.max_label!r}D)"
    return PipelineModel(
        [
            model,
            SQLTransformer(
                statement=f"SELECT *, {rating_sql} AS prediction FROM __THIS__"
            ),
        ]
    )


def get_forest_model(forest: PipelineModel) -> RandomForestRegressionModel:
    """Return the random forest stage of a forest pipeline, or of a longer pipeline that ends in one."""
    return forest.stages[-2]


def score(
    examples: DataFrame, forest: Forest, n_features: int = N_FEATURES
) -> DataFrame:
    """Add ``scored`` (whether the features are complete) and ``prediction``. Supports streaming and unlabelled input.

    ``n_features`` is used only when ``forest`` is None; otherwise the feature count comes from the model.
    """
    n_features = get_forest_model(forest).numFeatures if forest else n_features
    flagged_df = examples.withColumn(
        "scored", is_complete_vector("features", n_features)
    )
    if forest is None:
        return flagged_df.withColumn("prediction", lit(None).cast("double"))
    # Incomplete rows pass through the model as zero vectors, so that the input is read only once.
    features = when(col("scored"), col("features")).otherwise(
        array_repeat(lit(0.0), n_features)
    )
    predictions = forest.transform(
        flagged_df.withColumn(VECTOR_COLUMN, array_to_vector(features))
    )
    return predictions.select(
        *flagged_df.columns, when(col("scored"), col("prediction")).alias("prediction")
    )


def rmse(prediction: Column) -> Column:
    """Return an aggregate expression for the root mean squared error of a prediction against the label."""
    error = prediction.cast("double") - col(LABEL_COLUMN)
    return sqrt(avg(error * error))


def evaluate_predictions(predictions: DataFrame, mean_label: float | None) -> DataFrame:
    """Return one row with ``test_rows``, ``baseline_rmse`` (always predicting the mean) and ``test_rmse``."""
    return predictions.agg(
        count("*").alias("test_rows"),
        rmse(lit(mean_label)).alias("baseline_rmse"),
        rmse(col("prediction")).alias("test_rmse"),
    )


@dataclass(frozen=True)
class DepthSelection:
    """Depth tuning result: the validation RMSE per depth, the best depth and its fitted forest."""

    validation_rows: int
    errors: dict[int, float | None]
    depth: int | None
    forest: Forest


def select_best_depth(
    training: TrainingSet, depths: Sequence[int] = CANDIDATE_DEPTHS, seed: int = SEED
) -> DepthSelection:
    """Fit one forest per depth concurrently and compare their RMSE, using a 75/25 train/validation split.

    Ties go to the smaller depth. The best model is returned without refitting on the full training set.
    """
    is_validation = is_validation_row(seed=seed)
    train_split = TrainingSet.of(training.rows.filter(~is_validation))
    validation_df = training.rows.filter(is_validation)
    validation_rows = training.count - train_split.count
    if not validation_rows or not train_split.count:
        return DepthSelection(validation_rows, dict.fromkeys(depths), None, None)

    def evaluate_depth(depth: int) -> tuple[float, int, Forest]:
        forest = fit_forest(train_split, depth, seed)
        return (
            forest.transform(validation_df).agg(rmse(col("prediction"))).first()[0],
            depth,
            forest,
        )

    trials = run_concurrently(training.rows.sparkSession, evaluate_depth, depths)
    _, depth, forest = min(trials, key=lambda trial: trial[:2])
    return DepthSelection(
        validation_rows, {depth: error for error, depth, _ in trials}, depth, forest
    )


def feature_importance(
    examples: DataFrame, forest: Forest, n_features: int = N_FEATURES
) -> DataFrame:
    """Return the label correlation and share of the forest's error reduction for each feature ``position``."""
    reductions = (
        _error_reductions(get_forest_model(forest)) if forest else np.zeros(n_features)
    )
    shares = (reductions / (reductions.sum() or 1)).tolist()
    values = prepare_valid_examples(examples, len(shares)).select(
        LABEL_COLUMN, posexplode("features").alias("position", "value")
    )
    correlations = correlation(values, "value", LABEL_COLUMN, ["position"])
    importances = create_local_df(
        examples.sparkSession, enumerate(shares), "position int, importance double"
    )
    return importances.join(correlations, "position", "left").select(
        "position", col("correlation").alias("label_correlation"), "importance"
    )


def _error_reductions(model: RandomForestRegressionModel) -> np.ndarray:
    """Sum the squared error reduction of each feature's splits across all trees.

    MLlib's built-in importances weight every tree equally, regardless of how much variance it explains.
    """
    reductions = np.zeros(model.numFeatures)
    # The Python model does not expose its nodes.
    nodes = [tree.rootNode() for tree in model._java_obj.trees()]
    while nodes:
        node = nodes.pop()
        if node.numDescendants():
            reductions[node.split().featureIndex()] += (
                node.gain() * node.impurityStats().count()
            )
            nodes += [node.leftChild(), node.rightChild()]
    return reductions
