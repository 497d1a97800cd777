"""The six feature jobs. Each derives features for every row and saves their statistics as ``<job>.json``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct

from starshelf.analytics.categories import explode_sales_ranks
from starshelf.analytics.links import with_also_viewed_stats
from starshelf.analytics.ratings import with_rating_stats
from starshelf.functions.numbers import snap_to_zero
from starshelf.jobs.features import store_word_vectors
from starshelf.models.categories import CategoryEncoder
from starshelf.models.fills import UNKNOWN_TITLE, Fills
from starshelf.models.words import SkipGramConfig, embed_titles, find_synonyms
from starshelf.operators.profiling import feature_stats
from starshelf.sources.outputs import output_table
from starshelf.sources.reports import save_result
from starshelf.sources.tables import create_local_df

# Words whose nearest neighbours serve as a sanity check on the trained embeddings.
PROBE_WORDS = ("piano", "rice", "laptop")
_MEAN_TOLERANCE = 1e-9


def product_rating_stats(
    products: DataFrame, reviews: DataFrame, output_dir: str
) -> DataFrame:
    """Save summary statistics for per-product mean ratings and rating counts."""
    stats_df = feature_stats(
        with_rating_stats(products.select("asin"), reviews),
        ["mean_rating", "count_rating"],
    )
    return save_result(stats_df, output_dir, "product_rating_stats")


def category_rank_stats(products: DataFrame, output_dir: str) -> DataFrame:
    """Save summary statistics for categories and sales ranks, exploded to one row per sales-rank entry."""
    stats_df = feature_stats(
        explode_sales_ranks(products),
        ["best_sales_rank"],
        ["category", "best_sales_category"],
    )
    return save_result(
        stats_df.drop("num_nulls_best_sales_rank"), output_dir, "category_rank_stats"
    )


def also_viewed_stats(products: DataFrame, output_dir: str) -> DataFrame:
    """Save summary statistics for the mean prices and lengths of the also-viewed lists."""
    stats_df = feature_stats(
        with_also_viewed_stats(products),
        ["mean_price_also_viewed", "count_also_viewed"],
    )
    return save_result(stats_df, output_dir, "also_viewed_stats")


def imputation_stats(products: DataFrame, output_dir: str) -> DataFrame:
    """Save summary statistics for mean- and median-imputed prices, and the number of unknown titles."""
    unknown_title_count = count_if(col("unknown_imputed_title") == UNKNOWN_TITLE)
    stats_df = feature_stats(
        Fills.fit(products).transform(products),
        ["mean_imputed_price", "median_imputed_price"],
        extra=[unknown_title_count.alias("num_unknowns_unknown_imputed_title")],
    )
    return save_result(stats_df, output_dir, "imputation_stats")


def title_synonyms(
    products: DataFrame,
    output_dir: str,
    probe_words: Sequence[str] = PROBE_WORDS,
    settings: SkipGramConfig = SkipGramConfig(),
) -> DataFrame:
    """Save the ten nearest neighbours of each probe word. Also writes ``word_vectors`` and ``title_vectors``."""
    word_vectors_df = store_word_vectors(products, output_dir, settings)
    title_vectors_table = output_table(
        products.sparkSession, output_dir, "title_vectors"
    )
    title_vectors_df = title_vectors_table.replace(
        embed_titles(products, word_vectors_df, settings.size)
    )
    dfs_to_count = {"count_total": title_vectors_df, "size_vocabulary": word_vectors_df}
    synonyms_df = find_synonyms(word_vectors_df, probe_words).withColumns(
        {name: df.agg(count("*")).scalar() for name, df in dfs_to_count.items()}
    )
    return save_result(
        synonyms_df.orderBy("word", "rank"), output_dir, "title_synonyms"
    )


def category_encoding_means(products: DataFrame, output_dir: str) -> DataFrame:
    """Save the element-wise means of the one-hot and PCA vectors, and write per-row vectors to ``category_vectors``.

    That table stores one-hot vectors in sparse form, as a ``size`` and the ``index`` of the nonzero element. The
    sign of a principal component is arbitrary, so PCA means are reported as absolute values.
    """
    spark = products.sparkSession
    categorized_df = products.select("asin", "category").dropna(subset="category")
    encoder = CategoryEncoder.fit(categorized_df)
    sparse_one_hot = struct(
        lit(len(encoder.categories)).alias("size"), col("category_index").alias("index")
    )
    encoded_df = encoder.transform(categorized_df).withColumn("one_hot", sparse_one_hot)
    output_table(spark, output_dir, "category_vectors").replace(encoded_df)

    mean_vectors = {
        "one_hot": encoder.shares,
        "pca": abs(encoder.shares @ encoder.axes),
    }
    rows = [
        (name, position, value, int(encoder.counts.sum()))
        for name, vector in mean_vectors.items()
        for position, value in enumerate(vector.tolist())
    ]
    means_df = create_local_df(
        spark,
        rows,
        "vector string, position int, mean_value double, count_total bigint",
    )
    cleaned_df = means_df.withColumn(
        "mean_value", snap_to_zero(col("mean_value"), _MEAN_TOLERANCE)
    )
    return save_result(cleaned_df, output_dir, "category_encoding_means")
