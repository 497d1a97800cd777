"""Tests that count-based PCA matches a dense eigendecomposition and MLlib."""

import json

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, OneHotEncoder, StringIndexer
from pyspark.ml.stat import Summarizer

from starshelf.models import categories
from starshelf.plans import encodings
from starshelf.sources.outputs import output_table
from starshelf.sources.tables import load, create_local_df
from tests.compare import assert_rows


@pytest.mark.parametrize(
    "counts",
    [
        [7],
        [3, 3],
        [9, 1],
        [5] * 20,
        [9, 4, 4, 4, 2, 2, 1],
        [10**11, 10**11 - 1, 10**5, 2, 1],
        [10**12, 1],
        [100_000 // rank**2 + 1 for rank in range(1, 400)],
    ],
)
def test_axes_are_the_leading_eigenvectors(counts):
    proportions = np.array(counts) / sum(counts)
    covariance = np.diag(proportions) - np.outer(proportions, proportions)
    axes, variances = categories.compute_principal_axes(np.array(counts, float), 15)
    assert variances == pytest.approx(
        np.linalg.eigvalsh(covariance)[::-1][:15], abs=1e-12
    )
    assert covariance @ axes == pytest.approx(axes * variances, abs=1e-12)
    assert axes.T @ axes == pytest.approx(np.eye(min(15, len(counts))), abs=1e-9)


def test_means_and_explained_variance_match_mllib(spark, data_folders, tmp_path):
    data_dir = data_folders["sf0.1"]
    products = load(spark, data_dir, "product_processed").dropna(subset="category")
    # MLlib's encoder rejects empty category names. A common prefix avoids this and preserves sort order.
    products = products.selectExpr("'_' || category AS category")
    stages = [
        StringIndexer(inputCol="category", outputCol="index"),
        OneHotEncoder(inputCol="index", outputCol="one_hot", dropLast=False),
        PCA(k=15, inputCol="one_hot", outputCol="pca"),
    ]
    pipeline = Pipeline(stages=stages).fit(products)
    encoded = pipeline.transform(products)
    row_count = products.count()
    expected = [
        (name, position, abs(value), row_count)
        for name in ("one_hot", "pca")
        for position, value in enumerate(
            encoded.select(Summarizer.mean(encoded[name])).first()[0]
        )
    ]
    assert_rows(encodings.category_encoding_means(spark, data_dir, tmp_path), expected)
    assert len(
        json.loads((tmp_path / "category_encoding_means.json").read_text())
    ) == len(expected)
    assert (
        output_table(spark, tmp_path, "category_vectors").read().dropna().count()
        == row_count
    )

    variance_df = (
        encodings.category_pca_components(spark, data_dir)
        .select("component", "explained_share")
        .distinct()
    )
    assert_rows(variance_df, enumerate(pipeline.stages[-1].explainedVariance))


@pytest.mark.parametrize("folder", ["sf0.01", "awkward"])
def test_product_vectors_match_category_loadings_and_are_uncorrelated(
    spark, data_folders, folder
):
    components = encodings.category_pca_components(
        spark, data_folders[folder]
    ).collect()
    loadings = {
        (row["category"], row["component"]): row["loading"] for row in components
    }
    rows = encodings.category_pca_vectors(spark, data_folders[folder]).collect()
    assert all(
        value == loadings[category, n]
        for _, category, vector in rows
        for n, value in enumerate(vector)
    )
    covariance = np.cov([row["category_pca"] for row in rows], rowvar=False)
    assert covariance == pytest.approx(
        np.diag(np.sort(np.diag(covariance))[::-1]), abs=1e-12
    )


def test_single_category_explained_variance_and_unseen_encodings_are_null(spark):
    encoder = categories.CategoryEncoder.fit(
        create_local_df(spark, [("",), ("",), (None,)], "category string")
    )
    assert_rows(encoder.components(spark), [(0, "", 1.0, None)])
    encoded = encoder.transform(
        create_local_df(spark, [("",), ("unseen",)], "category string")
    )
    assert_rows(encoded, [("", 0, [1.0], [1.0]), ("unseen", None, None, None)])


def test_empty_input_returns_no_rows(spark, data_folders):
    queries = [
        encodings.category_encoding_means,
        encodings.category_pca_components,
        encodings.category_pca_vectors,
    ]
    assert all(query(spark, data_folders["empty"]).isEmpty() for query in queries)


def test_fit_raises_when_max_categories_exceeded(spark, monkeypatch):
    monkeypatch.setattr(categories, "MAX_CATEGORIES", 2)
    with pytest.raises(ValueError, match="over 2 values"):
        categories.CategoryEncoder.fit(create_local_df(spark, "abc", "category string"))
