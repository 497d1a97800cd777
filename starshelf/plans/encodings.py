"""Queries that encode the titles and categories in ``product_processed`` as vectors.

``word_partitions`` is a training parameter of the skip-gram model. If 0, it is derived from the token count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starshelf.jobs import features, summaries
from starshelf.models import words
from starshelf.models.categories import CategoryEncoder
from starshelf.sources.scratch import resolve_output_dir
from starshelf.sources.tables import load


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title into the lowercase tokens used by the skip-gram model."""
    return words.tokenize_titles(_load_products(spark, data_dir))


def title_vocabulary(
    spark: SparkSession, data_dir: str, min_count: int = words.MIN_COUNT
) -> DataFrame:
    """Build the vocabulary of title words that occur at least ``min_count`` times."""
    return words.build_vocabulary(_load_products(spark, data_dir), min_count)


def title_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    word_partitions: int = 0,
) -> DataFrame:
    """Train and save a vector for each vocabulary word."""
    config = words.SkipGramConfig(n_partitions=word_partitions)
    return features.store_word_vectors(
        _load_products(spark, data_dir), resolve_output_dir(spark, output_dir), config
    )


def title_vectors(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    word_partitions: int = 0,
) -> DataFrame:
    """Embed each title as the mean of its word vectors, trained from scratch or loaded from ``model_dir``."""
    return words.embed_titles(
        _load_products(spark, data_dir),
        _get_word_vectors(spark, data_dir, model_dir, word_partitions),
    )


def title_synonyms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    probe_words: Sequence[str] = summaries.PROBE_WORDS,
    word_partitions: int = 0,
) -> DataFrame:
    """Train word vectors, embed the titles, and save the nearest neighbors of each probe word."""
    output_dir = resolve_output_dir(spark, output_dir)
    config = words.SkipGramConfig(n_partitions=word_partitions)
    return summaries.title_synonyms(
        _load_products(spark, data_dir), output_dir, probe_words, config
    )


def word_neighbors(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    model_dir: str | None = None,
    word_partitions: int = 0,
) -> DataFrame:
    """Find the exact ``k`` nearest neighbors of each vocabulary word."""
    return words.find_word_neighbors(
        _get_word_vectors(spark, data_dir, model_dir, word_partitions), k
    )


def similar_titles(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    model_dir: str | None = None,
    word_partitions: int = 0,
) -> DataFrame:
    """Find each product's approximate nearest neighbors by title similarity."""
    return words.find_similar_titles(
        title_vectors(spark, data_dir, model_dir, word_partitions), k
    )


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each product's category as a frequency-ordered index and a one-hot vector."""
    return _encode_categories(spark, data_dir).drop("category_pca")


def category_pca_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product's one-hot category vector onto the principal components."""
    return _encode_categories(spark, data_dir).drop("category_index", "one_hot")


def category_pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal components of the one-hot categories and their explained variance."""
    return CategoryEncoder.fit(_load_products(spark, data_dir)).components(spark)


def category_encoding_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the categories and save the mean one-hot and PCA vectors."""
    return summaries.category_encoding_means(
        _load_products(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def _load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "product_processed")


def _get_word_vectors(
    spark: SparkSession, data_dir: str, model_dir: str | None, n_partitions: int
) -> DataFrame:
    if model_dir:
        return features.load_word_vectors(spark, model_dir)
    return words.fit_word_vectors(
        _load_products(spark, data_dir), words.SkipGramConfig(n_partitions=n_partitions)
    )


def _encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    product_categories = (
        _load_products(spark, data_dir)
        .select("asin", "category")
        .dropna(subset="category")
    )
    return CategoryEncoder.fit(product_categories).transform(product_categories)
