"""Tests for the CSV ingest, report, validation and delivery jobs. All records, valid or malformed, are synthetic."""

import json

import pytest

from starshelf.jobs import deliveries, ingest, reports
from starshelf.sources.exports import PRODUCT_EXPORT, REVIEW_EXPORT
from starshelf.sources.outputs import StoredTable, output_table
from starshelf.sources.schemas import PRODUCTS_SCHEMA
from starshelf.sources.tables import load_validated
from tests.compare import assert_rows
from tests.samples import (
    DELIVERY_DAYS,
    make_delivery_records,
    product_record,
    review_record,
    table,
    write_csv,
)

REVIEWS = [
    review_record(
        reviewer_id="u1",
        asin="A",
        helpful="[2, 3]",
        overall="5",
        review_time="09 13, 2009",
    ),
    review_record(
        reviewer_id="u1",
        asin="A",
        helpful="[0, 0]",
        overall="3",
        review_time="12 31, 2012",
    ),
    review_record(
        reviewer_id="u1",
        asin="B",
        helpful="[1, 4]",
        overall="4",
        review_time="01 1, 2014",
    ),
    review_record(
        reviewer_id="u2",
        asin="C",
        helpful="[0, 1]",
        overall="2",
        review_time="12 31, 2012",
    ),
    review_record(
        reviewer_id="u2",
        asin="D",
        helpful="[5, 5]",
        overall="1",
        review_time="01 1, 2014",
    ),
    review_record(
        reviewer_id="u3", asin="Z", helpful="[1,", overall="5", review_time="01 1, 2014"
    ),
    'u4,"cut\nshort"',
]
CATALOG = [
    product_record(
        asin="A",
        categories="[['Books', 'Fiction']]",
        price="10",
        related="{'also_viewed': ['Z']}",
    ),
    product_record(
        asin="B",
        categories="[['Toys']]",
        price="20",
        sales_rank="{'Toys': 5, 'Games': 2}",
    ),
    product_record(asin="C", categories="[['']]", price="ask us"),
    product_record(asin="D", categories="[]", price="50"),
    product_record(asin="E", price="100"),
    product_record(asin="F", categories="[['Books']]", price="N/A"),
    "G,too,few",
]


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def review_csv(tmp_path):
    return write_csv(tmp_path / "reviews.csv", REVIEW_EXPORT.header, REVIEWS)


@pytest.fixture
def product_csv(tmp_path):
    return write_csv(tmp_path / "products.csv", PRODUCT_EXPORT.header, CATALOG)


def test_review_ingest_quarantines_malformed_records_and_overwrites_on_rerun(
    spark, tmp_path, review_csv, out
):
    assert ingest.ingest_reviews(spark, review_csv, out).count() == 6
    assert_rows(
        output_table(spark, out, "review_csv_quarantine").read(), [(REVIEWS[-1],)]
    )

    record = review_record(
        asin=" 007",
        helpful="[2,3]",
        overall="five",
        unix_review_time="1.5e9",
        review_time="2017",
    )
    typed_df = ingest.ingest_reviews(
        spark, write_csv(tmp_path / "new.csv", REVIEW_EXPORT.header, [record]), out
    )
    assert_rows(
        typed_df,
        [
            (
                None,
                " 007",
                None,
                "[2,3]",
                2,
                3,
                None,
                None,
                None,
                1500000000,
                "2017",
                2017,
            )
        ],
    )
    assert output_table(spark, out, "review_csv_quarantine").read().isEmpty()
    assert (
        load_validated(spark, str(out / "reviews"), "reviews").first()[
            "unix_review_time"
        ]
        == 1.5e9
    )


def test_product_ingest_decodes_literals_and_preserves_output_on_failure(
    spark, review_csv, product_csv, out
):
    ingest.ingest_products(spark, product_csv, out)
    with pytest.raises(Exception, match="reviews.csv"):
        ingest.ingest_products(spark, review_csv, out)
    products_df = output_table(spark, out, "products").read()
    assert products_df.schema == PRODUCTS_SCHEMA and products_df.count() == 6
    assert products_df.filter("asin = 'B'").first()["sales_rank"] == {
        "Toys": 5,
        "Games": 2,
    }


def test_reviewer_report(spark, review_csv, out):
    summary_df = reports.reviewer_report(spark, review_csv, out)
    report = json.loads((out / "reviewer_report.json").read_text())
    assert report["avg_ratings"] == {
        "count": 3,
        "mean": 3.5,
        "std": 1.8,
        "min": 1.5,
        "25%": 2.75,
        "50%": 4.0,
        "75%": 4.5,
        "max": 5.0,
    }
    assert_rows(
        summary_df,
        [(metric, *statistics.values()) for metric, statistics in report.items()],
    )
    assert_rows(
        output_table(spark, out, "review_csv_quarantine").read(), [(REVIEWS[-1],)]
    )


def test_quality_report_writes_metrics_and_overwrites_on_rerun(
    spark, tmp_path, review_csv, product_csv, out
):
    reports.quality_report(spark, review_csv, product_csv, out)
    report = json.loads((out / "data_quality_report.json").read_text())
    assert list(report) == ["q1", "q2", "q3", "q4", "q5", "q6"]
    assert (report["q1"]["products"]["price"], report["q1"]["reviews"]["helpful"]) == (
        16.67,
        0.0,
    )
    assert report["q2"] == -0.85
    assert report["q3"] == {
        "mean": 45.0,
        "std": 40.41,
        "50%": 35.0,
        "min": 10.0,
        "max": 100.0,
    }
    assert list(report["q4"].items()) == [("Books", 2), ("", 1), ("Toys", 1)]
    assert (report["q5"], report["q6"]) == (1, 1)

    full_catalog_csv = write_csv(
        tmp_path / "all.csv",
        PRODUCT_EXPORT.header,
        [*CATALOG, product_record(asin="Z")],
    )
    reports.quality_report(spark, review_csv, full_catalog_csv, out)
    report = json.loads((out / "data_quality_report.json").read_text())
    assert (report["q5"], report["q6"]) == (0, 0)


def test_strict_validation_fails_after_writing_the_quarantine(spark, out):
    valid_df = table(spark, "review_csv", make_delivery_records(REVIEWS[:5]))
    assert ingest.validate([(valid_df, REVIEW_EXPORT)], out, strict=True).isEmpty()
    invalid_df = table(
        spark, "product_csv", make_delivery_records(CATALOG[2:], CATALOG[2:3])
    )
    with pytest.raises(ingest.ValidationError, match="3 faulty records"):
        ingest.validate(
            [(valid_df, REVIEW_EXPORT), (invalid_df, PRODUCT_EXPORT)], out, strict=True
        )
    assert_rows(
        output_table(spark, out, "quarantine")
        .read()
        .select("csv_text", "faults.fault"),
        [
            (CATALOG[2], ["malformed"]),
            (CATALOG[6], ["field_count"]),
            (CATALOG[2], ["malformed", "repeated_key"]),
        ],
    )


@pytest.fixture
def stop_before_second_delivery(monkeypatch):
    """Crash once, after quarantining the second delivery's invalid records but before upserting its valid ones."""
    original_upsert = StoredTable.upsert

    def upsert_or_crash(self, df, keys, batch, combine=None):
        if batch == DELIVERY_DAYS[1].isoformat():
            monkeypatch.setattr(StoredTable, "upsert", original_upsert)
            raise SimulatedCrash
        original_upsert(self, df, keys, batch, combine)

    monkeypatch.setattr(StoredTable, "upsert", upsert_or_crash)


@pytest.fixture
def catalog_inputs(spark):
    products_df = table(
        spark, "products", [{"asin": key, "title": "old", "price": 1.0} for key in "AK"]
    )
    first = [
        product_record(asin="A", title="first"),
        product_record(asin="N", title="first"),
    ]
    second = [
        product_record(asin=key, title=title) for key, title in ["Nx", "Ny", "Az"]
    ]
    return products_df, table(
        spark,
        "product_csv",
        make_delivery_records(first, [*second, product_record(title="keyless"), "x"]),
    )


def assert_fully_merged(catalog_df):
    changes_df = deliveries.summarize_catalog_changes(catalog_df).select(
        "asin", "action", "title", "price"
    )
    assert_rows(
        changes_df,
        [
            ("A", "updated", "z", None),
            ("K", "kept", "old", 1.0),
            ("N", "inserted", "y", None),
        ],
    )


def test_catalog_upsert_is_resumable_and_idempotent(
    spark, out, catalog_inputs, stop_before_second_delivery
):
    with pytest.raises(SimulatedCrash):
        deliveries.upsert_catalog(*catalog_inputs, out)
    partial_df = output_table(spark, out, "catalog").read().select("asin", "title")
    assert_rows(partial_df, [("A", "first"), ("K", "old"), ("N", "first")])
    for _ in range(2):
        assert_fully_merged(deliveries.upsert_catalog(*catalog_inputs, out))
    assert output_table(spark, out, "catalog_quarantine").read().count() == 2


def test_late_delivery_does_not_overwrite_newer_data(out, catalog_inputs):
    products_df, records_df = catalog_inputs
    deliveries.upsert_catalog(
        products_df, records_df.filter(records_df.delivered_on == DELIVERY_DAYS[1]), out
    )
    assert_fully_merged(deliveries.upsert_catalog(products_df, records_df, out))


def test_rejects_late_records_for_already_merged_date(out, catalog_inputs):
    products_df, records_df = catalog_inputs
    deliveries.upsert_catalog(
        products_df, records_df.filter(records_df.record_id != 1), out
    )
    with pytest.raises(deliveries.ChangedDeliveryError, match=str(DELIVERY_DAYS[0])):
        deliveries.upsert_catalog(products_df, records_df, out)


def test_profile_update_resumes_without_reprocessing_or_double_counting(
    spark, out, stop_before_second_delivery
):
    history_df = table(
        spark,
        "reviews",
        [{"reviewer_id": reviewer_id, "overall": 2.0} for reviewer_id in ("u0", "u1")],
    )
    with pytest.raises(SimulatedCrash):
        deliveries.update_profiles(
            history_df,
            table(spark, "review_csv", make_delivery_records(REVIEWS[:2], REVIEWS[2:])),
            out,
        )
    expected = [
        ("u0", 1, 2.0, None, 0, 0, None),
        ("u1", 4, 3.5, 2009, 3, 7, DELIVERY_DAYS[1]),
        ("u2", 2, 1.5, 2012, 5, 6, DELIVERY_DAYS[1]),
        ("u3", 1, 5.0, 2014, 0, 0, DELIVERY_DAYS[1]),
    ]
    # The history and the first delivery are already merged, so changing them must not affect the result.
    records_df = table(
        spark, "review_csv", make_delivery_records(REVIEWS[3:5], REVIEWS[2:])
    )
    for _ in range(2):
        assert_rows(
            deliveries.update_profiles(history_df.limit(0), records_df, out), expected
        )
    assert output_table(spark, out, "reviewer_tallies_quarantine").read().count() == 1
