"""Tests that all three CSV readers match Python's CSV reader. The malformed records are synthetic."""

import gzip
import random
from dataclasses import replace
from pathlib import Path

import pytest

from starshelf.sources.csv_fields import MISSING_MARKERS, read_fields, split_fields
from starshelf.sources.csv_tables import read_inferred, read_typed
from starshelf.sources.exports import PRODUCT_EXPORT, REVIEW_EXPORT
from starshelf.streaming import ingest
from tests.compare import assert_rows
from tests.samples import (
    csv_record,
    make_delivery_records,
    product_record,
    review_record,
    table,
    write_csv,
)

WHOLE_FILES, BY_LINES = 2**40, 0
HEADER = ",".join(REVIEW_EXPORT.header)


def random_records(count, seed=0):
    rng = random.Random(seed)

    def random_field():
        if rng.random() < 0.1:
            return rng.choice(MISSING_MARKERS)
        return "".join(
            rng.choices('ab ,"\n\r\t\\#é🎁\ufeff\u2028\0', k=rng.randint(0, 5))
        )

    return [
        [random_field() for _ in range(rng.choice([9, 9, 9, 9, 2, 8, 10]))]
        for _ in range(count)
    ]


def assert_fields(fields_df, records):
    valid_rows = [
        [None if text in MISSING_MARKERS else text for text in row]
        for row in records
        if len(row) == 9
    ]
    assert_rows(fields_df.filter("sound").select(*REVIEW_EXPORT.columns), valid_rows)
    malformed_rows = [(csv_record(row),) for row in records if len(row) != 9]
    assert_rows(fields_df.filter("NOT sound").select("csv_text"), malformed_rows)


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    return session


@pytest.mark.parametrize("max_file_bytes", [WHOLE_FILES, 20_000, BY_LINES])
def test_read_fields_round_trips_records(small_splits, tmp_path, max_file_bytes):
    long_text = 'many "lines",\n\n' * 3000
    large = [
        *random_records(1500),
        ["spans", "splits", *[long_text] * 7],
        ["unsound", long_text],
    ]
    small = random_records(30, seed=1)
    for name, records in {"large": large, "small": small, "empty": []}.items():
        write_csv(
            tmp_path / f"{name}.csv",
            REVIEW_EXPORT.header,
            [csv_record(row) for row in records],
        )
    assert_fields(
        read_fields(small_splits, tmp_path, REVIEW_EXPORT, max_file_bytes),
        large + small,
    )


def test_split_fields_round_trips_records(spark):
    records = [*random_records(1500), [""] * 30_000]
    raw_df = table(
        spark, "review_csv", make_delivery_records([csv_record(row) for row in records])
    )
    assert_fields(split_fields(raw_df, REVIEW_EXPORT), records)


def test_empty_record_is_malformed(spark):
    fields_df = split_fields(
        table(spark, "review_csv", make_delivery_records(["", " ", ",,,,,,,,"])),
        REVIEW_EXPORT,
    )
    assert_rows(
        fields_df.select("csv_text", "sound"),
        [("", False), (" ", False), (",,,,,,,,", True)],
    )


@pytest.mark.parametrize("max_file_bytes", [WHOLE_FILES, BY_LINES])
@pytest.mark.parametrize(
    "header", [REVIEW_EXPORT.header[::-1], REVIEW_EXPORT.header[:-1]]
)
def test_rejects_file_with_mismatched_header(spark, tmp_path, header, max_file_bytes):
    write_csv(tmp_path / "good.csv", REVIEW_EXPORT.header, [review_record(asin="A")])
    write_csv(tmp_path / "other.csv", header, [review_record(asin="B")])
    with pytest.raises(Exception, match="other.csv"):
        read_fields(spark, tmp_path, REVIEW_EXPORT, max_file_bytes).collect()


@pytest.mark.parametrize("reader", [WHOLE_FILES, BY_LINES, "stream"])
@pytest.mark.parametrize(
    ("start", "accepted"),
    [
        (f"\n{HEADER}", True),
        ("\ufeff" + HEADER.replace("asin", '"asin"'), True),
        (HEADER.upper(), False),
        (f'"{HEADER}"', False),
    ],
    ids=["after a blank line", "marked and quoted", "upper case", "one quoted field"],
)
def test_header_validation_is_consistent_across_readers(
    spark, tmp_path, reader, start, accepted
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "day [1].csv").write_text(f"{start}\n{review_record(asin='A')}\n")

    def read():
        if reader != "stream":
            return read_fields(spark, input_dir, REVIEW_EXPORT, reader)
        ingest.start_review_ingest(
            spark, input_dir, tmp_path / "out"
        ).awaitTermination()
        return ingest.read_reviews(spark, tmp_path / "out")

    if accepted:
        assert_rows(read().select("asin"), [("A",)])
    else:
        with pytest.raises(Exception, match="header does not conform"):
            read()


@pytest.mark.parametrize("max_file_bytes", [WHOLE_FILES, BY_LINES])
def test_reads_gzip_file_with_camel_case_header(spark, tmp_path, max_file_bytes):
    export = REVIEW_EXPORT.camel_cased()
    csv_path = Path(
        write_csv(
            tmp_path / "plain",
            export.header,
            [review_record(reviewer_id="R1", asin="007")],
        )
    )
    (tmp_path / "reviews.csv.gz").write_bytes(gzip.compress(csv_path.read_bytes()))
    fields_df = read_fields(spark, tmp_path / "*.gz", export, max_file_bytes)
    assert csv_path.read_text().startswith("reviewerID,asin,reviewerName")
    assert_rows(fields_df.select("reviewer_id", "asin"), [("R1", "007")])


@pytest.mark.parametrize("max_file_bytes", [WHOLE_FILES, BY_LINES])
def test_reads_crlf_line_endings(spark, tmp_path, max_file_bytes):
    records = [
        ["a", "two\nlines", "two\r\nlines", *"bcdefg"],
        ["too", "few"],
        ["a"] * 8 + ["quoted,"],
    ]
    lines = map(csv_record, [REVIEW_EXPORT.header, *records])
    (tmp_path / "reviews.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    assert_fields(
        read_fields(
            spark, tmp_path, replace(REVIEW_EXPORT, line_end="\r\n"), max_file_bytes
        ),
        records,
    )


def test_schema_inference_accepts_arbitrary_column_names(spark, tmp_path):
    inferred_df = read_inferred(
        spark, write_csv(tmp_path / "any.csv", ["sound", "net.weight"], ["loud,1.5"])
    )
    assert inferred_df.first().asDict() == {"sound": "loud", "net.weight": 1.5}


def test_declared_and_inferred_types(spark, tmp_path):
    record = product_record(asin="007", categories="[['Toys']]", price="2.5")
    path = write_csv(
        tmp_path / "products.csv", PRODUCT_EXPORT.header, [record, "unsound"]
    )
    columns = ["asin", "categories", "price", "brand"]
    assert_rows(
        read_typed(spark, path, PRODUCT_EXPORT).select(columns),
        [("007", [["Toys"]], 2.5, None)],
    )
    assert_rows(
        read_inferred(spark, path).select(columns), [(7, "[['Toys']]", 2.5, None)]
    )
