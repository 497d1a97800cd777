"""Merge-on-read for keyed tables stored as layers, oldest first. Later rows supersede earlier ones with the same key.

Layers are sorted by the key's hash bucket on write, so key lookups can use Parquet statistics to skip the
files and pages of all other buckets.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from starshelf.sources.sizes import input_bytes

# Null for rows written without keys. Those rows are never pruned.
BUCKET = "_bucket"
N_BUCKETS = 2**20
# A full scan is cheaper than bucket pruning below this table size or above this number of buckets.
SMALL_TABLE_BYTES = 8 * 2**20
MAX_NAMED_BUCKETS = 2**13


def bucket_and_sort(
    rows: DataFrame, keys: Sequence[str], across_files: bool = False
) -> DataFrame:
    """Add the bucket column and sort by it. A global sort (``across_files``) evaluates the input twice."""
    bucketed_df = rows.withColumn(BUCKET, _bucket(keys))
    return (
        bucketed_df.orderBy(BUCKET)
        if across_files
        else bucketed_df.sortWithinPartitions(BUCKET)
    )


def merge_layers(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge the layers, keeping the latest row for each key."""
    base_df, *change_layers = (layer.drop(BUCKET) for layer in layers)
    if not change_layers:
        return base_df
    changes_df = _union_layers(change_layers)
    return _filter_by_keys(base_df, changes_df, keys, "left_anti").unionByName(
        _get_latest_records(changes_df, keys)
    )


def lookup_keys(
    layers: Sequence[DataFrame], keys: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Return the latest row for each key in ``keys_df``.

    If ``keys_df`` is small and materialized, Spark broadcasts it and avoids shuffling the layers for the join.
    """
    stored_df = _union_layers(layers)
    keys_df = keys_df.select(
        *[col(key).cast(stored_df.schema[key].dataType) for key in keys]
    ).distinct()
    if input_bytes(stored_df) >= SMALL_TABLE_BYTES:
        buckets = keys_df.select(_bucket(keys)).distinct().take(MAX_NAMED_BUCKETS + 1)
        if len(buckets) <= MAX_NAMED_BUCKETS:
            buckets_sql = ", ".join(str(bucket) for (bucket,) in buckets) or "-1"
            stored_df = stored_df.filter(
                f"{BUCKET} IS NULL OR {BUCKET} IN ({buckets_sql})"
            )
    return _get_latest_records(
        _filter_by_keys(stored_df.drop(BUCKET), keys_df, keys, "left_semi"), keys
    )


def find_compaction_start(layers: Sequence[DataFrame]) -> int:
    """Return the index of the first layer no larger than all later layers combined, or else the second to last.

    Compacting from there at least doubles the size of a row's layer, which limits write amplification.
    """
    sizes = [input_bytes(layer) for layer in layers]
    return next(
        (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
        len(sizes) - 2,
    )


def _bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(N_BUCKETS)).cast("int")


def _union_layers(layers: Sequence[DataFrame]) -> DataFrame:
    indexed_layers = [
        layer.withColumn("_layer", lit(i)) for i, layer in enumerate(layers)
    ]
    return reduce(DataFrame.unionByName, indexed_layers)


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row from the latest layer. Assumes keys are unique within each layer."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(desc("_layer")))
    return (
        df.withColumn("_age", row_number)
        .filter(col("_age") == 1)
        .drop("_layer", "_age")
    )


def _filter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply a null-safe semi or anti join on the keys."""
    keys_df = other_df.select(*[col(key).alias(f"_wanted_{key}") for key in keys])
    return rows.join(
        keys_df, [col(key).eqNullSafe(col(f"_wanted_{key}")) for key in keys], how
    )
