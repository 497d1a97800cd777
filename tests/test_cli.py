"""End-to-end tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from starshelf.cli import main
from starshelf.sources.exports import PRODUCT_EXPORT, REVIEW_EXPORT
from starshelf.sources.tables import table_path
from tests import samples
from tests.compare import assert_rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.mark.parametrize(
    "command", [[], ["query"], ["stream"], ["query", "train_validation_split"]]
)
def test_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: starshelf" in capsys.readouterr().out


def test_query_accepts_parameters_as_options(run, data_folders, tmp_path):
    assert " P7|" in run(
        "query", "product_lookup", data_folders["awkward"], "--asin", "P7"
    )
    run(
        "query",
        "product_preview",
        data_folders["awkward"],
        "--n-rows",
        3,
        "--export",
        tmp_path / "preview",
    )
    assert pq.read_table(tmp_path / "preview").num_rows == 3


def test_quality_report_reads_camel_case_exports(run, tmp_path):
    paths = [
        samples.write_csv(
            tmp_path / export.name, export.camel_cased().header, [make_record(asin="A")]
        )
        for export, make_record in (
            (REVIEW_EXPORT, samples.review_record),
            (PRODUCT_EXPORT, samples.product_record),
        )
    ]
    run("quality-report", *paths, tmp_path / "out", "--camel-case")
    missing_pct = json.loads(
        (tmp_path / "out" / "data_quality_report.json").read_text()
    )["q1"]
    assert (missing_pct["reviews"]["reviewerID"], missing_pct["products"]["asin"]) == (
        100.0,
        0.0,
    )


def test_table_command_shows_stream_output(run, data_folders, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        samples.arrow_table("reviews", [{"asin": "P7"}]),
        tmp_path / "inbox" / "0.parquet",
    )
    products_path = table_path(data_folders["awkward"], "products")
    run(
        "stream",
        "product-ratings",
        tmp_path / "inbox",
        tmp_path / "out",
        "--products",
        products_path,
    )
    assert " P7|" in run("table", tmp_path / "out" / "product_ratings")


def test_ingest_csv_infers_schema_stores_and_profiles_data(run, spark, tmp_path):
    # The record with too few fields is deliberately malformed.
    records = ["007,5,é,", "-7,5.0,5,N/A", "too,few", ",2e0,5.0,"]
    path = samples.write_csv(
        tmp_path / "any.csv", ["n", "net.weight", "sound", "blank"], records
    )
    run(
        "ingest-csv",
        path,
        tmp_path / "out",
        "--name",
        "parts",
        "--export",
        tmp_path / "profile",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "profile")),
        [
            ("parts", "n", 0, "bigint", 3, 2, 2, -7.0, 7.0, 0.0, None),
            ("parts", "net.weight", 1, "double", 3, 3, 2, 2.0, 5.0, 4.0, None),
            ("parts", "sound", 2, "string", 3, 3, 3, None, None, None, 5),
            ("parts", "blank", 3, "string", 3, 0, 0, None, None, None, 0),
        ],
    )
    assert "too,few" in run("table", tmp_path / "out" / "parts_quarantine")
