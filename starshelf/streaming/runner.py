"""Shared file source, checkpoint and trigger setup for the streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from starshelf.sources import files
from starshelf.sources.outputs import output_table
from starshelf.sources.schemas import CAMEL_CASE_NAMES, TABLE_SCHEMAS

FILES_PER_BATCH = 1000

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# State is never evicted, so keep it on disk rather than on the heap and checkpoint only the changelog.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a directory of Parquet files with the table's schema, accepting snake-case or camel-case columns."""
    schema = TABLE_SCHEMAS[table_name]
    aliases = {
        snake: camel
        for snake, camel in CAMEL_CASE_NAMES.items()
        if snake in schema.names
    }
    read_schema = StructType(
        [
            *schema,
            *[
                StructField(camel, schema[snake].dataType)
                for snake, camel in aliases.items()
            ],
        ]
    )
    df = (
        spark.readStream.schema(read_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(input_dir))
    )
    return df.select(
        *[
            coalesce(name, aliases[name]).alias(name) if name in aliases else name
            for name in schema.names
        ]
    )


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``1 minute``), or uses ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", files.join(output_dir, "checkpoint"))
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent as batches can be replayed."""
    return start(
        stream_df.writeStream.foreachBatch(process_batch), output_dir, interval
    )


def start_upserts(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    table_name: str,
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into an output table. Each batch reads and writes only its updated keys."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table = output_table(updates_df.sparkSession, output_dir, table_name)
        if table.includes(batch_id):
            # A replayed batch must still be evaluated for the state store to commit its next version.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, keys, batch_id)

    with _use_rocksdb_state_store(aggregated_df.sparkSession):
        return start(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            output_dir,
            interval,
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults for unset state store configs. A query copies them when it starts."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
