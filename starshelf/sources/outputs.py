"""Versioned job outputs with atomic commits.

Each write goes to a new subdirectory of the output location. Once complete, it is committed by adding a
numbered manifest to ``_versions``, and readers use the highest version. A job that fails midway therefore
leaves the previous output intact, and a rerun replaces an output without deleting anything.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import Protocol, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from starshelf.sources import files, layers

logger = logging.getLogger(__name__)

# Number of small writes that triggers compaction, which keeps table reads cheap.
WRITES_PER_CONSOLIDATION = 16

# A monotonically increasing streaming micro-batch ID, or a delivery name.
BatchId = int | str
Model = TypeVar("Model")


@dataclass
class _VersionManifest:
    """Metadata for one output version: its data directories, schema, keys and committed batches."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    keys: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    n_batches: int = 0
    last_batch: int = -1
    deliveries: list[str] = field(default_factory=list)

    def includes(self, batch_id: BatchId) -> bool:
        return (
            batch_id <= self.last_batch
            if isinstance(batch_id, int)
            else batch_id in self.deliveries
        )

    def note(self, batch_id: BatchId) -> None:
        self.n_batches += 1
        if isinstance(batch_id, int):
            self.last_batch = batch_id
        else:
            self.deliveries.append(batch_id)


class _VersionedOutput:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    def exists(self) -> bool:
        """Return whether the output has a committed version."""
        return self._latest().number > 0

    def current_folders(self) -> list[str]:
        """Return the current version's data directories. Any others hold superseded or uncommitted writes."""
        manifest = self._latest()
        return [self._path(folder) for folder in manifest.folders + manifest.changes]

    def _path(self, name: str) -> str:
        return files.join(self.location, name)

    def _version_file(self, version: int) -> str:
        return self._path(f"_versions/{version:012}.json")

    def _write(self, write_fn: Callable[[str], None]) -> str:
        folder = f"data-{uuid.uuid4().hex}"
        write_fn(self._path(folder))
        return folder

    def _latest(self, required: bool = False) -> _VersionManifest:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_file(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        if (
            version := bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        ):
            return _VersionManifest(
                **json.loads(files.read_text(self.spark, self._version_file(version)))
            )
        if required:
            raise FileNotFoundError(f"nothing has been saved at {self.location}")
        return _VersionManifest()

    def _publish(self, manifest: _VersionManifest) -> None:
        """Commit the manifest as the next version. Fail if a concurrent writer already committed that version."""
        manifest.number += 1
        files.write_text(
            self.spark,
            self._version_file(manifest.number),
            json.dumps(asdict(manifest)),
        )
        logger.info("published version %d of %s", manifest.number, self.location)

    def _start_over(self, folder: str, schema: StructType | None = None) -> None:
        self._publish(
            _VersionManifest(
                self._latest().number, [folder], schema and schema.jsonValue()
            )
        )


class Saveable(Protocol):
    """An object that can save itself to a new directory, such as an MLlib model."""

    def save(self, path: str, /) -> None: ...


class StoredModel(_VersionedOutput):
    """Versioned storage for a fitted model in its native format."""

    def save(self, model: Saveable) -> None:
        """Save the model as the latest version, which :meth:`load` returns."""
        self._start_over(self._write(model.save))

    def load(self, load_fn: Callable[[str], Model]) -> Model:
        """Load the latest saved model using a function such as ``PipelineModel.load``."""
        return load_fn(self._path(self._latest(required=True).folders[0]))


class StoredTable(_VersionedOutput):
    """A versioned Parquet table written by full overwrite, batch append or keyed upsert.

    Batch writes are idempotent: the batch ID is committed atomically with its rows, and committed batches
    are skipped. A job can therefore safely replay any batch after a restart.
    """

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        manifest = self._latest(required=True)
        return layers.merge_layers(self._layers(manifest), manifest.keys)

    def lookup(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current rows matching ``keys_df``. ``keys`` must be the keys the table was written with."""
        return layers.lookup_keys(
            self._layers(self._latest(required=True)), keys, keys_df
        )

    def includes(self, batch_id: BatchId) -> bool:
        """Return whether the batch has been committed."""
        return self._latest().includes(batch_id)

    def replace(self, rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and return the stored rows. Pass ``keys`` to cluster the data for lookups."""
        output_df = (
            layers.bucket_and_sort(rows, keys, across_files=True) if keys else rows
        )
        self._start_over(self._write(output_df.write.parquet), rows.schema)
        return self.read()

    def replace_sifted(
        self, rows: DataFrame, is_accepted: Column, columns: Sequence[str]
    ) -> DataFrame:
        """Overwrite the table with the given columns of the accepted rows, and return the rejected rows.

        A single partitioned write produces both sets, which avoids recomputing or caching the input.
        """
        routed_df = rows.withColumn(
            "route", when(is_accepted, "accepted").otherwise("rejected")
        )
        folder = self._write(routed_df.write.partitionBy("route").parquet)
        accepted_dir = f"{folder}/route=accepted"
        rejected_dir = f"{folder}/route=rejected"
        for name in (accepted_dir, rejected_dir):
            files.make_folder(self.spark, self._path(name))
        self._start_over(accepted_dir, rows.select(*columns).schema)
        return self.spark.read.schema(rows.schema).parquet(self._path(rejected_dir))

    def append(self, rows: DataFrame, batch_id: BatchId) -> None:
        """Append a batch unless it has already been committed."""
        manifest = self._latest()
        if manifest.includes(batch_id):
            return
        manifest.folders.append(self._write(rows.write.parquet))
        manifest.schema = manifest.schema or rows.schema.jsonValue()
        manifest.note(batch_id)
        # Tiered compaction: each full tier merges into the next, so a row is rewritten only O(log n) times.
        tier_writes = manifest.n_batches
        while tier_writes % WRITES_PER_CONSOLIDATION == 0:
            tier_df = self._scan(
                manifest, *manifest.folders[-WRITES_PER_CONSOLIDATION:]
            ).drop(layers.BUCKET)
            manifest.folders[-WRITES_PER_CONSOLIDATION:] = [
                self._write(tier_df.write.parquet)
            ]
            tier_writes //= WRITES_PER_CONSOLIDATION
        self._publish(manifest)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        batch_id: BatchId,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert a batch by key unless it has already been committed.

        ``merge_fn`` receives the union of the incoming and matching stored rows and returns one row per key.
        Without it, keys must be unique within the batch. Only changed rows are written. Change layers are
        compacted together, and merged into the base layer only once their combined size reaches its size.
        """
        manifest = self._latest()
        if manifest.includes(batch_id):
            return
        manifest.keys = list(keys)
        if merge_fn:
            rows = merge_fn(
                self.lookup(rows, keys).unionByName(rows) if manifest.folders else rows
            )
        folder = self._write(layers.bucket_and_sort(rows, keys).write.parquet)
        (manifest.changes if manifest.folders else manifest.folders).append(folder)
        manifest.schema = manifest.schema or rows.schema.jsonValue()
        if len(manifest.changes) >= WRITES_PER_CONSOLIDATION:
            self._consolidate_changes(manifest)
        manifest.note(batch_id)
        self._publish(manifest)

    def _consolidate_changes(self, manifest: _VersionManifest) -> None:
        dfs = self._layers(manifest)
        start = layers.find_compaction_start(dfs)
        rows = layers.bucket_and_sort(
            layers.merge_layers(dfs[start:], manifest.keys),
            manifest.keys,
            across_files=True,
        )
        if start:
            manifest.changes[start - 1 :] = [self._write(rows.write.parquet)]
        else:
            manifest.folders, manifest.changes = [self._write(rows.write.parquet)], []

    def _layers(self, manifest: _VersionManifest) -> list[DataFrame]:
        return [
            self._scan(manifest, *manifest.folders),
            *[self._scan(manifest, name) for name in manifest.changes],
        ]

    def _scan(self, manifest: _VersionManifest, *folders: str) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(layers.BUCKET, "integer")
        return self.spark.read.schema(schema).parquet(*map(self._path, folders))


def output_table(spark: SparkSession, output_dir: str, name: str) -> StoredTable:
    """Return a handle to the named table in a job's output directory."""
    return StoredTable(spark, files.join(output_dir, name))


def output_model(spark: SparkSession, output_dir: str, name: str) -> StoredModel:
    """Return a handle to the named model in a job's output directory."""
    return StoredModel(spark, files.join(output_dir, name))
