"""Fit a single regression tree and export it as human-readable decision rules."""

from collections.abc import Iterator

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starshelf.models import SEED
from starshelf.models.examples import (
    LABEL_COLUMN,
    N_FEATURES,
    VECTOR_COLUMN,
    training_set,
    prepare_valid_examples,
)
from starshelf.models.forest import DEFAULT_DEPTH
from starshelf.sources.tables import create_local_df

_LEAF_SCHEMA = "leaf int, rule string, train_rows bigint, prediction double"


def summarize_tree_leaves(
    train_df: DataFrame,
    test_df: DataFrame,
    depth: int = DEFAULT_DEPTH,
    seed: int = SEED,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit a tree and return one row per leaf with its decision rule, training mean and test squared error."""
    spark = train_df.sparkSession
    with training_set(train_df, n_features) as training:
        if not training.count:
            return create_local_df(
                spark,
                [],
                f"{_LEAF_SCHEMA}, test_rows bigint, test_squared_error double",
            )
        regressor = DecisionTreeRegressor(
            featuresCol=VECTOR_COLUMN, labelCol=LABEL_COLUMN, maxDepth=depth, seed=seed
        )
        tree = regressor.setLeafCol("leaf").fit(training.rows)

    leaves = create_local_df(
        spark,
        [(leaf_id, *leaf) for leaf_id, leaf in enumerate(extract_leaf_rules(tree))],
        _LEAF_SCHEMA,
    )
    error = col("prediction") - col(LABEL_COLUMN)
    leaf_errors = (
        tree.transform(prepare_valid_examples(test_df, n_features))
        .groupBy(col("leaf").cast("int").alias("leaf"))
        .agg(
            count("*").alias("test_rows"),
            F.sum(error * error).alias("test_squared_error"),
        )
    )
    return leaves.join(leaf_errors, "leaf", "left").fillna(
        0, ["test_rows", "test_squared_error"]
    )


def extract_leaf_rules(
    tree: DecisionTreeRegressionModel,
) -> list[tuple[str, int, float]]:
    """Return the rule, training count and prediction of each leaf, in MLlib's left-to-right leaf index order."""

    def iter_leaves(node, conditions: list[str]) -> Iterator[tuple[str, int, float]]:
        if node.numDescendants() == 0:
            yield " and ".join(
                conditions
            ), node.impurityStats().rawCount(), node.prediction()
            return
        feature = f"f{node.split().featureIndex()}"
        threshold = np.format_float_positional(node.split().threshold(), trim="0")
        yield from iter_leaves(
            node.leftChild(), [*conditions, f"{feature} <= {threshold}"]
        )
        yield from iter_leaves(
            node.rightChild(), [*conditions, f"{feature} > {threshold}"]
        )

    # The Python model does not expose its nodes.
    return list(iter_leaves(tree._java_obj.rootNode(), []))
