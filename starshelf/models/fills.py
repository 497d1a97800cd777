"""Impute missing prices with the catalogue's mean and median, and missing titles with a constant."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from starshelf.functions.missing import nan_to_null
from starshelf.operators.distribution import (
    MEDIAN,
    compute_mean_and_median,
    describe_approx,
)

UNKNOWN_TITLE = "unknown"


@dataclass(frozen=True)
class Fills:
    """A fitted imputer holding a catalogue's mean and lower median price. Both are None if it has no prices."""

    mean: float | None
    median: float | None

    @classmethod
    def fit(cls, products: DataFrame, approx: bool = False) -> "Fills":
        """Compute the mean and median price. The median is always an observed price, whether exact or from a sketch."""
        price_stats = (
            describe_approx(products, "price", quantiles=MEDIAN)
            if approx
            else compute_mean_and_median(products, "price")
        )
        return cls(*price_stats.select("mean", "median").first())

    def transform(self, products: DataFrame) -> DataFrame:
        """Add ``price_missing``, both imputed prices and the imputed title. Empty titles are not treated as missing."""
        price = nan_to_null("price")
        return products.withColumns(
            {
                "price_missing": price.isNull(),
                "mean_imputed_price": coalesce(price, lit(self.mean)),
                "median_imputed_price": coalesce(price, lit(self.median)),
                "unknown_imputed_title": coalesce("title", lit(UNKNOWN_TITLE)),
            }
        )
