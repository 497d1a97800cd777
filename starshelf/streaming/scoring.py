"""Score a stream of feature vectors with the forest model saved in the job's output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starshelf.jobs.training import load_forest, train_and_save_forest
from starshelf.models.examples import N_FEATURES
from starshelf.models.forest import score
from starshelf.sources import files
from starshelf.streaming.runner import start


def start_scoring(
    examples: DataFrame,
    train: DataFrame,
    output_dir: str,
    interval: str | None = None,
    n_features: int = N_FEATURES,
) -> StreamingQuery:
    """Start a query that appends one prediction per example to the ``predictions`` table, exactly once.

    ``train`` is read only if no saved model exists, so a restart reuses the same model.
    """
    forest = load_forest(examples.sparkSession, output_dir) or train_and_save_forest(
        train, output_dir, n_features
    )
    predictions = score(examples, forest, n_features).select(
        "row_id", "scored", "prediction"
    )
    return start(
        predictions.writeStream.format("parquet").option(
            "path", _predictions_path(output_dir)
        ),
        output_dir,
        interval,
    )


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions written so far."""
    return spark.read.schema(
        "row_id bigint, scored boolean, prediction double"
    ).parquet(_predictions_path(output_dir))


def _predictions_path(output_dir: str) -> str:
    return files.join(output_dir, "predictions")
