"""Test seller file jobs using Python's built-in CSV reader as the reference."""

import os
from datetime import datetime

import pytest

from starloom import schemas
from starloom.filesystem import FileSystem
from starloom.plans.queries import clean_product_files
from starloom.sources import seller_files
from starloom.sources.dataset import scan_table
from starloom.sources.queries import scan_review_files
from tests import by_hand
from tests.support import (
    assert_same_rows,
    read_rows,
    supplied,
    collect_tuples,
    write_csv,
)


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request):
    if request.param == "supplied":
        return supplied("sf0.1")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")


def test_columns_are_mapped_using_each_file_header(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "review_files"):
        header, records = by_hand.parse_csv(file["body"])
        for record_no, record in enumerate(records, start=1):
            if "summary" not in header:
                record["summary"] = record.get("reviewtext")
            values = map(record.get, schemas.RAW_REVIEW_COLUMNS)
            expected.append((file["file_id"], record_no, *values))
    assert_same_rows(collect_tuples(scan_review_files(spark, data_dir)), expected)


def test_product_files_use_their_own_columns_as_defaults(spark, data_dir):
    def clean_record(get_field):
        ranks = by_hand.parse_literal(get_field("salesrank"))
        sales = get_field("sales_category"), by_hand.number(get_field("sales_rank"))
        if isinstance(ranks, dict) and ranks:
            sales = next(iter(ranks.items()))
        category = by_hand.first_category(get_field("categories"))
        return (
            *map(get_field, ["asin", "metadataid", "imurl"]),
            sales[0],
            by_hand.whole(sales[1]),
            get_field("first_category") if category is None else category,
            *map(get_field, ["title", "description"]),
            by_hand.number(
                (get_field("price") or "").replace("$", "").replace(",", "")
            ),
            *map(get_field, ["related", "brand"]),
        )

    expected = [
        (file["file_id"], record_no, *clean_record(record.get))
        for file in read_rows(data_dir, "product_files")
        for record_no, record in enumerate(by_hand.parse_csv(file["body"])[1], start=1)
        if record.get("asin")
    ]
    assert_same_rows(collect_tuples(clean_product_files(spark, data_dir)), expected)


def test_files_round_trip_through_remote_storage_layout(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(FileSystem, "qualify", lambda _, path: f"hdfs:{path}")
    source_df = scan_table(spark, awkward_dir, "review_files")
    files_df = seller_files.scan_files(
        spark, seller_files.write_files(source_df, f"{tmp_path}/out")
    )
    assert (tmp_path / "out" / "_SUCCESS").exists()
    assert_same_rows(
        *(
            collect_tuples(seller_files.review_records(df))
            for df in (files_df, source_df)
        )
    )


def test_files_without_metadata_in_name_get_id_and_load_time(spark, tmp_path):
    for name in ["a.csv", "b c.csv"]:
        write_csv(tmp_path / name, "asin", name)
        os.utime(tmp_path / name, (1, 1))
    files_df = seller_files.scan_files(spark, str(tmp_path), datetime(2025, 7, 1))
    rows = seller_files.parse_records(files_df, ["asin"]).collect()
    assert len({row.file_id for row in rows}) == 2
    assert {row.delivered_at for row in rows} == {datetime(2025, 7, 1)}
