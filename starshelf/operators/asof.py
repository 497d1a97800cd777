"""A skew-tolerant as-of join that avoids per-key cross products and splits hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    spark_partition_id,
    struct,
    when,
)

from starshelf.sources.scratch import materialize, replace_stage


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
) -> DataFrame:
    """Add the ``order_col`` of the latest strictly earlier right row with the same join keys as ``output_col``.

    Unmatched left rows are dropped, and the result is materialized.

    Both sides are range-partitioned together by key and order, so a hot key spans many partitions. Only the
    last right row of each partition is carried forward to later ones. The partitioned data is materialized
    because the range boundaries are sampled and could change on recomputation.
    """
    is_right, key = col("_offered"), struct(*keys)
    union_df = left.withColumn("_offered", lit(False)).unionByName(
        right.select(*keys, order_col, lit(True).alias("_offered")),
        allowMissingColumns=True,
    )
    partitioned_df = materialize(
        union_df.repartitionByRange(*keys, order_col, is_right).withColumn(
            "_slice", spark_partition_id()
        )
    )

    right_row = when(is_right, struct(key.alias("key"), col(order_col).alias("order")))
    prior_partitions_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_per_partition = partitioned_df.groupBy("_slice").agg(
        F.max(right_row).alias("_last")
    )
    carryover_df = last_per_partition.select(
        "_slice", F.max("_last").over(prior_partitions_window).alias("_carried")
    )

    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(order_col, is_right)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = partitioned_df.withColumn(
        "_within",
        last(when(is_right, col(order_col)), ignorenulls=True).over(running_window),
    )
    latest_order = coalesce(
        "_within", when(col("_carried.key") == key, col("_carried.order"))
    )
    joined_df = (
        filled_df.filter(~is_right)
        .join(broadcast(carryover_df), "_slice")
        .select(*left.columns, latest_order.alias(output_col))
    )
    return replace_stage(partitioned_df, joined_df.filter(col(output_col).isNotNull()))
