"""Index categories by frequency, one-hot encode them, and project the vectors onto their principal components.

The covariance of one-hot vectors with relative frequencies p is diag(p) - p p'. PCA can therefore be fitted
from the category counts alone, without building or aggregating any vectors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    concat,
    desc,
    get,
    lit,
    posexplode,
    try_divide,
)

from starshelf.sources.tables import create_local_df

N_COMPONENTS = 15
# Maximum one-hot dimension, as in MLlib's PCA. It bounds the data collected and broadcast here.
MAX_CATEGORIES = 65_535
_BISECTIONS = 100


@dataclass(frozen=True)
class CategoryEncoder:
    """A fitted encoder holding categories in descending frequency order, each with a count and a row of ``axes``.

    The columns of ``axes`` are the unit principal axes, and ``variances`` holds their eigenvalues, largest first.
    """

    categories: list[str]
    counts: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, column: str = "category", n_components: int = N_COMPONENTS
    ) -> "CategoryEncoder":
        """Fit the encoder on the counts of non-null categories, breaking frequency ties by code point."""
        counts_df = df.filter(col(column).isNotNull()).groupBy(column).count()
        category_counts = counts_df.orderBy(desc("count"), column).take(
            MAX_CATEGORIES + 1
        )
        if len(category_counts) > MAX_CATEGORIES:
            raise ValueError(
                f"{column} has over {MAX_CATEGORIES} values; index it with value_counts instead"
            )
        counts = np.array([count for _, count in category_counts], dtype=float)
        return cls(
            [category for category, _ in category_counts],
            counts,
            *compute_principal_axes(counts, n_components),
        )

    @property
    def shares(self) -> np.ndarray:
        """The relative frequency of each category, which equals the mean one-hot vector."""
        return self.counts / max(self.counts.sum(), 1)

    def transform(self, df: DataFrame, column: str = "category") -> DataFrame:
        """Add ``category_index``, ``one_hot`` and the uncentred ``category_pca``, all null for unseen categories."""
        lookup_df = create_local_df(
            df.sparkSession,
            zip(self.categories, range(len(self.categories)), self.axes.tolist()),
            f"`{column}` string, category_index int, category_pca array<double>",
        )
        index, zero = col("category_index"), lit(0.0)
        one_hot = concat(
            array_repeat(zero, index),
            lit([1.0]),
            array_repeat(zero, len(self.categories) - 1 - index),
        )
        encoded = df.join(broadcast(lookup_df), column, "left")
        return encoded.select(
            *df.columns, index, one_hot.alias("one_hot"), "category_pca"
        )

    def components(self, spark: SparkSession) -> DataFrame:
        """Return each component's ``loading`` on each category, and its explained variance ratio."""
        total_variance = float(self.shares @ (1 - self.shares))
        loadings_df = create_local_df(
            spark,
            zip(self.categories, self.axes.tolist()),
            "category string, row array<double>",
        )
        variances = lit(self.variances.tolist()).cast("array<double>")
        return loadings_df.select(
            posexplode("row").alias("component", "loading"), "category"
        ).select(
            "component",
            "category",
            "loading",
            try_divide(get(variances, "component"), lit(total_variance)).alias(
                "explained_share"
            ),
        )


def compute_principal_axes(
    counts: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading eigenvectors and eigenvalues of diag(p) - p p', given counts in descending order.

    The eigenvalues of this rank-one update interlace the relative frequencies p (Golub, 1973): eigenvalue j lies
    between p[j] and p[j + 1]. Each is computed independently, without building the covariance matrix.
    """
    n_axes = min(n_components, len(counts))
    axes = np.zeros((len(counts), n_axes))
    roots = np.zeros(n_axes)
    for j in range(n_axes):
        if j == len(counts) - 1:
            # Every one-hot vector sums to 1, so the variance along the all-ones direction is zero.
            axes[:, j] = 1
        elif counts[j] == counts[j + 1]:
            # Any contrast among equally frequent categories is an eigenvector; these Helmert contrasts are orthogonal.
            tie_start = int(np.argmax(counts == counts[j]))
            axes[tie_start : j + 1, j], axes[j + 1, j], roots[j] = (
                1,
                tie_start - j - 1,
                counts[j],
            )
        else:
            gaps = _compute_secular_root_gaps(counts, j)
            axes[:, j], roots[j] = counts / gaps, counts[j] - gaps[j]
    return axes / np.linalg.norm(axes, axis=0), roots / max(counts.sum(), 1)


def _compute_secular_root_gaps(counts: np.ndarray, j: int) -> np.ndarray:
    """Return ``counts - x``, where x is the root of sum(counts / (counts - x)) between counts[j + 1] and counts[j]."""
    shifted = counts - counts[j + 1]
    low, high = 0.0, shifted[j]
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if np.sum(counts / (shifted - middle)) < 0 else (low, middle)
        )
    return shifted - middle
