"""Check that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from starshelf.operators import skew
from starshelf.operators.iteration import IterativeJoinContext
from starshelf.operators.skew import Salting, skew_join
from starshelf.sources.tables import create_local_df
from tests.compare import assert_rows


def make_skewed_df(spark, n_rows):
    """Return a DataFrame in which a third of the rows share the same key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50_000)
    return spark.range(0, n_rows, numPartitions=32).select(key.alias("key"))


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, every_repeated_key_is_hot, how):
    keys = (
        [("hot", 1)] * 30
        + [("unknown", 1)] * 10
        + [(None, 1)] * 10
        + [("cold", 1), ("hot", 2)]
    )
    facts = create_local_df(spark, keys, "a string, b int").repartition(5)
    rows = [
        ("hot", 1, "x"),
        ("hot", 1, "y"),
        ("cold", 1, "z"),
        (None, 1, "n"),
        ("unused", 1, "u"),
    ]
    dimension = create_local_df(spark, rows, "a string, b int, label string")
    assert_rows(
        skew_join(facts, dimension, ["a", "b"], how),
        facts.join(dimension, ["a", "b"], how).collect(),
    )


def test_skew_join_distributes_hot_key_without_broadcast_or_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    facts = make_skewed_df(session, 3_000_000)
    dimension = session.range(50_000).toDF("key")
    assert largest_partition_share(facts.join(dimension, "key")) > 0.33
    assert largest_partition_share(skew_join(facts, dimension, "key")) < 0.1


def test_clustering_distributes_hot_key_and_colocates_duplicate_rows(
    spark, every_repeated_key_is_hot
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    facts = session.range(0, 4000, numPartitions=4).select(
        lit(0).alias("key"), (col("id") % 1000).alias("value")
    )
    clustered_df = Salting.measure(facts, ["key"]).cluster(facts)
    assert largest_partition_share(clustered_df) < 0.25
    assert clustered_df.select("value", spark_partition_id()).distinct().count() == 1000


def test_every_hot_key_is_salted_in_proportion_to_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2000)
    # 1,500 keys with 100 rows each, one with 10,000 rows and 20,000 with one row. Partitions average 90 rows.
    row_id = col("id")
    key = (
        when(row_id < 150_000, row_id % 1500)
        .when(row_id < 160_000, -1)
        .otherwise(row_id)
    )
    facts = session.range(0, 180_000, numPartitions=4).select(key.alias("key"))

    replica_counts = (
        Salting.measure(facts, ["key"])
        .replicate(facts.distinct())
        .groupBy("key")
        .agg(count("*").alias("n"))
    )
    assert_rows(replica_counts.groupBy("n").count(), [(1, 20_000), (8, 1500), (512, 1)])


def test_skew_join_rejects_full_join_and_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), "id", "full")
    with pytest.raises(TypeError, match="bigint"):
        skew_join(spark.range(1), create_local_df(spark, [(1,)], "id int"), "id")


def test_iterative_joins_do_not_leak_config_or_cached_rdds(spark):
    original_conf = spark.conf.getAll
    n_cached_rdds = len(spark.sparkContext._jsc.getPersistentRDDs())
    with IterativeJoinContext(spark.range(10)) as join_context:
        result = join_context.result(
            join_context.joiner("id")(join_context.facts.filter("id < 2"))
        )
    assert_rows(result, [(0,), (1,)])
    assert result.sparkSession is spark and spark.conf.getAll == original_conf
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= n_cached_rdds
