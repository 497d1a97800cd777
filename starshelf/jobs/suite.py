"""Run the six feature jobs and the two random forest jobs as one resumable batch."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starshelf.concurrency import run_concurrently
from starshelf.jobs import summaries, training
from starshelf.models.examples import N_FEATURES
from starshelf.sources import files
from starshelf.sources.reports import read_json, result_path, write_json
from starshelf.sources.tables import load_validated, create_local_df

logger = logging.getLogger(__name__)

INPUT_NAMES = (
    "reviews",
    "products",
    "product_processed",
    "ml_features_train",
    "ml_features_test",
)


@dataclass(frozen=True)
class JobSpec:
    """A job's entry point, positional input tables, keyword options, and the result field holding its row count."""

    run: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    options: tuple[str, ...] = ()
    count_field: str = "count_total"


_TRAIN_TEST_INPUTS = ("ml_features_train", "ml_features_test")
# Schedule the longest jobs first, so that shorter jobs run as worker slots free up.
JOB_SPECS = {
    "rating_forest_tuned": JobSpec(
        training.rating_forest_tuned, _TRAIN_TEST_INPUTS, ("n_features",), "test_rows"
    ),
    "title_synonyms": JobSpec(
        summaries.title_synonyms, ("product_processed",), ("probe_words",)
    ),
    "rating_forest": JobSpec(
        training.rating_forest, _TRAIN_TEST_INPUTS, ("n_features",), "test_rows"
    ),
    "product_rating_stats": JobSpec(
        summaries.product_rating_stats, ("products", "reviews")
    ),
    "also_viewed_stats": JobSpec(summaries.also_viewed_stats, ("products",)),
    "imputation_stats": JobSpec(summaries.imputation_stats, ("products",)),
    "category_encoding_means": JobSpec(
        summaries.category_encoding_means, ("product_processed",)
    ),
    "category_rank_stats": JobSpec(summaries.category_rank_stats, ("products",)),
}


def run_all(
    spark: SparkSession,
    locations: Mapping[str, str],
    output_dir: str,
    probe_words: Sequence[str] = summaries.PROBE_WORDS,
    n_features: int = N_FEATURES,
    parallelism: int = 4,
) -> DataFrame:
    """Run the jobs with no saved result, and return ``task``, ``count_total`` and ``result_json`` for every job.

    ``locations`` maps the five input names to their paths. Each job writes its result atomically as its last
    step, so the result doubles as a completion marker. If a job fails, the others finish before the error is raised.
    """
    locations = {name: str(locations[name]) for name in INPUT_NAMES}
    pending_jobs = [
        job
        for name, job in JOB_SPECS.items()
        if not files.exists(spark, result_path(output_dir, name))
    ]
    required_inputs = {name for job in pending_jobs for name in job.inputs}
    tables = {
        name: load_validated(spark, locations[name], name) for name in required_inputs
    }
    options = {"probe_words": list(probe_words), "n_features": n_features}
    _claim_output_dir(spark, output_dir, locations | options)
    logger.info("%d of %d jobs are still to run", len(pending_jobs), len(JOB_SPECS))

    def run_job(job: JobSpec) -> None:
        job.run(
            *[tables[name] for name in job.inputs],
            output_dir,
            **{name: options[name] for name in job.options},
        )

    run_concurrently(spark, run_job, pending_jobs, parallelism)
    rows = []
    for name, job in JOB_SPECS.items():
        path = result_path(output_dir, name)
        result = read_json(spark, path)
        rows.append(
            (
                name,
                result[0][job.count_field] if result else 0,
                files.read_text(spark, path),
            )
        )
    return create_local_df(
        spark, rows, "task string, count_total bigint, result_json string"
    )


def _claim_output_dir(spark: SparkSession, output_dir: str, run_config: dict) -> None:
    """Record or validate the directory's inputs and options, so results from another configuration are not reused."""
    manifest_path = files.join(output_dir, "_inputs.json")
    if not files.exists(spark, manifest_path):
        write_json(spark, manifest_path, run_config)
    elif read_json(spark, manifest_path) != run_config:
        raise ValueError(
            f"{output_dir} holds results from other inputs or options; choose a new folder"
        )
