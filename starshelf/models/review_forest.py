"""Build features from raw reviews and products, and fit a random forest pipeline that predicts ratings."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, expr, lit, xxhash64

from starshelf.analytics.categories import with_first_sales_rank
from starshelf.analytics.links import with_also_viewed_stats
from starshelf.functions.catalog import top_category
from starshelf.functions.missing import nan_to_null
from starshelf.models.categories import N_COMPONENTS, CategoryEncoder
from starshelf.models.examples import LABEL_COLUMN, VECTOR_COLUMN, training_set
from starshelf.models.fills import Fills
from starshelf.models.forest import fit_forest
from starshelf.models.words import SkipGramConfig, fit_word_vectors, with_title_vectors

# Pseudo-count of average ratings, used to shrink small-sample means toward the global mean.
SHRINKAGE = 3
# Marks a missing rank, count or price. Valid values are never negative, so a tree split can isolate it.
MISSING_SENTINEL = -1

N_TITLE_FEATURES = 8
N_CATEGORY_FEATURES = 4


def get_product_attributes(products: DataFrame) -> DataFrame:
    """Return the catalogue-derived attributes of each product, without imputation."""
    return with_also_viewed_stats(with_first_sales_rank(products)).select(
        "asin",
        nan_to_null("price").alias("price"),
        top_category().alias("category"),
        "title",
        "best_sales_rank",
        "count_also_viewed",
        "mean_price_also_viewed",
    )


def numeric_feature_exprs(
    mean_rating: float | None, fill_values: Fills
) -> dict[str, str]:
    """Return SQL expressions for the eight non-null numeric features, based on product attributes and prior ratings.

    SQL strings can be saved in an MLlib pipeline, with the fitted values inlined as literals.
    """

    def smoothed_mean_sql(prefix: str) -> str:
        rating_sum = f"coalesce({prefix}_prior_count * {prefix}_prior_mean, 0)"
        return f"({rating_sum} + {SHRINKAGE} * {mean_rating or 0.0!r}D) / ({prefix}_prior_count + {SHRINKAGE})"

    return {
        "product_rating": smoothed_mean_sql("product"),
        "product_ratings": "product_prior_count",
        "reviewer_rating": smoothed_mean_sql("reviewer"),
        "reviewer_ratings": "reviewer_prior_count",
        "filled_price": f"coalesce(price, {MISSING_SENTINEL if fill_values.median is None else fill_values.median!r}D)",
        "filled_rank": f"coalesce(best_sales_rank, {MISSING_SENTINEL})",
        "filled_viewed_count": f"coalesce(count_also_viewed, {MISSING_SENTINEL})",
        "filled_viewed_price": f"coalesce(mean_price_also_viewed, {MISSING_SENTINEL})",
    }


def fit_review_forest(
    train_df: DataFrame, mean_rating: float, fill_values: Fills
) -> PipelineModel:
    """Fit a standard MLlib pipeline that adds ``prediction`` to unimputed rows and loads without this package.

    Training categories are indexed by frequency rank. Null and unseen categories share the next index.
    """
    # Adding 0 makes the index a continuous feature. As a nominal feature, it would need a bin for every value.
    feature_exprs = numeric_feature_exprs(mean_rating, fill_values) | {
        "category_rank": "category_level + 0"
    }
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in feature_exprs.items())
    categories = CategoryEncoder.fit(train_df, n_components=0).categories or [""]
    stages = [
        StringIndexerModel.from_labels(
            categories, "category", "category_level", handleInvalid="keep"
        ),
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol=VECTOR_COLUMN),
    ]
    # Reviews that match on these columns produce identical examples, so their order does not matter.
    row_id = xxhash64("reviewer_id", "asin", "unix_review_time", LABEL_COLUMN).alias(
        "row_id"
    )
    examples = (
        PipelineModel(stages)
        .transform(train_df)
        .select(row_id, vector_to_array(VECTOR_COLUMN).alias("features"), LABEL_COLUMN)
    )
    with training_set(examples, len(feature_exprs)) as training:
        return PipelineModel([*stages, *fit_forest(training).stages])


def with_padded_vectors(
    attributes: DataFrame, title_size: int, category_size: int
) -> DataFrame:
    """Replace ``title`` and ``category`` with ``title_vector`` and ``category_pca``, zero-padded to the given sizes."""
    encoder = CategoryEncoder.fit(attributes, n_components=category_size)
    word_vectors = fit_word_vectors(attributes, SkipGramConfig(size=title_size))
    encoded_df = encoder.transform(
        with_title_vectors(attributes, word_vectors, title_size)
    )

    def pad_vector(name: str, size: int) -> Column:
        zeros = lit([0.0] * size)
        return coalesce(F.slice(concat(name, zeros), 1, size), zeros).alias(name)

    vectors = pad_vector("title_vector", title_size), pad_vector(
        "category_pca", category_size
    )
    return encoded_df.select(*attributes.drop("title", "category").columns, *vectors)


def feature_array(mean_rating: float | None, fill_values: Fills) -> Column:
    """Build the 20-element feature array from product attributes, prior ratings, and title and category vectors."""
    numeric_features = [
        expr(sql).cast("double")
        for sql in numeric_feature_exprs(mean_rating, fill_values).values()
    ]
    return concat(array(*numeric_features), "title_vector", "category_pca")


def feature_sets(
    mean_rating: float | None, fill_values: Fills
) -> dict[str, tuple[Column, int]]:
    """Return the array column and its size for each feature group to compare, and for all groups combined."""
    numeric_features = {
        name: expr(sql).cast("double")
        for name, sql in numeric_feature_exprs(mean_rating, fill_values).items()
    }
    catalog_features = [
        feature
        for name, feature in numeric_features.items()
        if name.startswith("filled_")
    ]
    groups = {
        "ratings": (
            array(
                numeric_features["product_ratings"],
                coalesce("product_prior_mean", lit(mean_rating or 0)),
            ),
            2,
        ),
        "catalog": (array(*catalog_features), len(catalog_features)),
        "title": (col("title_vector"), SkipGramConfig.size),
        "category": (col("category_pca"), N_COMPONENTS),
    }
    arrays, sizes = zip(*groups.values())
    return groups | {"all": (concat(*arrays), sum(sizes))}
