"""Build and store feature tables and their fitted preprocessing steps."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starshelf.analytics import links
from starshelf.analytics.categories import with_first_sales_rank
from starshelf.analytics.ratings import with_rating_stats
from starshelf.functions.catalog import top_category
from starshelf.models.fills import Fills
from starshelf.models.words import SkipGramConfig, fit_word_vectors
from starshelf.operators.ranking import value_counts
from starshelf.operators.skew import skew_join
from starshelf.sources import files
from starshelf.sources.outputs import output_model, output_table
from starshelf.sources.reports import read_json, write_json


def store_related_edges(products: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``related_edges`` table with one row per related-list entry, and return it."""
    return output_table(products.sparkSession, output_dir, "related_edges").replace(
        links.build_edges(products)
    )


def store_product_features(
    products: DataFrame, reviews: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``product_features`` table with one wide row per product, and return it."""
    # Flatten nested columns before the joins to avoid shuffling them.
    flat_df = with_first_sales_rank(Fills.fit(products).transform(products)).withColumn(
        "category", top_category()
    )
    features_df = with_rating_stats(links.with_also_viewed_stats(flat_df), reviews)
    return output_table(products.sparkSession, output_dir, "product_features").replace(
        features_df.select(
            "asin",
            "mean_rating",
            "count_rating",
            "category",
            "best_sales_category",
            "best_sales_rank",
            "count_also_viewed",
            "mean_price_also_viewed",
            "mean_imputed_price",
            "median_imputed_price",
            "unknown_imputed_title",
        )
    )


def store_word_vectors(
    products: DataFrame, output_dir: str, config: SkipGramConfig = SkipGramConfig()
) -> DataFrame:
    """Fit word vectors, save them to the ``word_vectors`` table for downstream jobs, and return them."""
    table = output_table(products.sparkSession, output_dir, "word_vectors")
    return fit_word_vectors(products, config, table.replace)


def load_word_vectors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the most recently saved word vectors."""
    return output_table(spark, output_dir, "word_vectors").read()


@dataclass(frozen=True)
class CatalogSteps:
    """A catalog's fitted price imputer and category index. The index stays a DataFrame, so it can be any size."""

    fills: Fills
    category_index: DataFrame

    @classmethod
    def fit(cls, products: DataFrame) -> "CatalogSteps":
        """Fit the price imputer and index the categories from 0 by descending frequency."""
        ranked_df = value_counts(
            products.select(top_category().alias("category")), "category"
        )
        index_df = ranked_df.select(
            "category", (col("rank") - 1).cast("int").alias("category_index")
        )
        return cls(Fills.fit(products), index_df)

    def transform(self, products: DataFrame) -> DataFrame:
        """Add the imputed columns, ``category`` and ``category_index``, which is null for unseen categories."""
        imputed_df = self.fills.transform(products).withColumn(
            "category", top_category()
        )
        return skew_join(imputed_df, self.category_index, "category", "left")

    def save(self, path: str) -> None:
        """Save both steps to a new directory."""
        self.category_index.write.parquet(files.join(path, "category_index"))
        write_json(
            self.category_index.sparkSession,
            files.join(path, "fills.json"),
            asdict(self.fills),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CatalogSteps":
        """Load the steps written by :meth:`save`."""
        index_df = spark.read.schema("category string, category_index int").parquet(
            files.join(path, "category_index")
        )
        return cls(Fills(**read_json(spark, files.join(path, "fills.json"))), index_df)


def fit_catalog_steps(products: DataFrame, output_dir: str) -> None:
    """Fit the imputer and the category index, and save them together as the ``catalog_steps`` model."""
    output_model(products.sparkSession, output_dir, "catalog_steps").save(
        CatalogSteps.fit(products)
    )


def apply_catalog_steps(new_products: DataFrame, output_dir: str) -> DataFrame:
    """Apply the saved steps without refitting. Each result is independent of the catalog and other new products."""
    spark = new_products.sparkSession
    steps = output_model(spark, output_dir, "catalog_steps").load(
        lambda path: CatalogSteps.load(spark, path)
    )
    return steps.transform(new_products)
