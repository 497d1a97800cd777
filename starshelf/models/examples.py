"""Prepare tables of ``row_id``, ``features`` and the label ``overall`` for the rating models."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, shiftrightunsigned, when, xxhash64

from starshelf.concurrency import compute_partition_count
from starshelf.functions.missing import nan_to_null
from starshelf.functions.vectors import is_complete_vector
from starshelf.models import SEED
from starshelf.sources.scratch import persisted

N_FEATURES = 20
LABEL_COLUMN = "overall"
# The column that holds the features as an MLlib vector.
VECTOR_COLUMN = "feature_vector"

_MIN_ROWS_PER_PARTITION = 4_000
_MAX_ROWS_PER_PARTITION = 500_000
# Fixed so that the model does not depend on the cluster size.
_NOMINAL_CORES = 8


def prepare_valid_examples(
    examples: DataFrame, n_features: int = N_FEATURES
) -> DataFrame:
    """Filter to examples with a label and complete features, and add the features as an MLlib vector."""
    valid_examples = examples.filter(
        is_complete_vector("features", n_features)
        & nan_to_null(LABEL_COLUMN).isNotNull()
    )
    # Set the vector size in the metadata so that MLlib does not run a job to infer it from the first row.
    vector = array_to_vector("features").alias(
        VECTOR_COLUMN, metadata={"ml_attr": {"num_attrs": n_features}}
    )
    return valid_examples.select("*", vector)


def is_validation_row(
    key: Column | str = "row_id", validation_fraction: float = 0.25, seed: int = SEED
) -> Column:
    """Return whether a row belongs to the validation set of a random split.

    Rows are assigned by hashing the key. Unlike ``randomSplit``, this does not depend on row order or
    partitioning, so the two splits stay disjoint and complete across reruns and task retries.
    """
    return (
        shiftrightunsigned(xxhash64(lit(seed), key), 11) < validation_fraction * 2**53
    )


def assign_validation_split(
    examples: DataFrame, validation_fraction: float = 0.25, seed: int = SEED
) -> DataFrame:
    """Return each ``row_id`` with its split, ``train`` or ``validation``, in the ``side`` column."""
    split = when(
        is_validation_row("row_id", validation_fraction, seed), "validation"
    ).otherwise("train")
    return examples.select("row_id", split.alias("side"))


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both tables, prepending a ``dataset`` column set to ``train`` or ``test``."""
    return train.selectExpr("'train' AS dataset", "*").unionByName(
        test.selectExpr("'test' AS dataset", "*")
    )


@dataclass(frozen=True)
class TrainingSet:
    """Valid examples with their row count and the mean, minimum and maximum of their labels."""

    rows: DataFrame
    count: int
    mean_label: float | None
    min_label: float | None
    max_label: float | None

    @classmethod
    def of(cls, df: DataFrame) -> "TrainingSet":
        """Build a training set from valid examples by computing their count and label statistics."""
        return cls(
            df,
            *df.agg(
                F.count("*"),
                avg(LABEL_COLUMN),
                F.min(LABEL_COLUMN),
                F.max(LABEL_COLUMN),
            ).first(),
        )


@contextmanager
def training_set(
    examples: DataFrame, n_features: int = N_FEATURES
) -> Iterator[TrainingSet]:
    """Cache the valid examples with deterministic partitioning and row order.

    MLlib seeds its sampling per partition, so this ensures that a seed gives the same model regardless of how
    the input is stored. It also spreads a single small file over several cores.
    """
    dataset = TrainingSet.of(prepare_valid_examples(examples, n_features))
    n_partitions = compute_partition_count(
        dataset.count, _MIN_ROWS_PER_PARTITION, _MAX_ROWS_PER_PARTITION, _NOMINAL_CORES
    )
    repartitioned = (
        dataset.rows.drop("features")
        .repartition(n_partitions, "row_id")
        .sortWithinPartitions("row_id")
    )
    with persisted(repartitioned) as cached:
        yield replace(dataset, rows=cached)
