"""Round-trip tests for packed keys and compressed feeds.

All test data is synthetic.
"""

from datetime import datetime
from pathlib import Path

from pyspark.sql.functions import col, length

from starloom import schemas
from starloom.functions.keys import pack_key
from starloom.reports.star import denormalize_fact
from starloom.sources import feeds
from starloom.sources.dataset import deliver_feed, table_path
from tests.support import assert_same_rows, create_df, collect_tuples


def test_digests_pack_to_16_bytes_and_all_keys_round_trip(
    spark, warehouse, as_if_large
):
    digest = "00ff" * 8
    other_keys = [
        digest.upper(),
        digest[1:],
        digest + "0",
        "g" * 32,
        "é" * 16,
        "x" * 16,
        " ",
        "",
        None,
    ]
    fact = create_df(
        spark,
        schemas.FACT_SCHEMA,
        *[{"review_sk": key} for key in [digest, *other_keys]]
    )
    warehouse.fact.replace(fact)

    packable_df = fact.filter(length(pack_key(col("review_sk"))) == 16)
    assert collect_tuples(packable_df.select("review_sk")) == [(digest,)]
    assert_same_rows(
        collect_tuples(denormalize_fact(warehouse).select(*fact.columns)),
        collect_tuples(fact),
    )


def test_delivered_feed_is_compressed_and_round_trips(spark, tmp_path):
    record = {
        "delivered_at": datetime(2025, 6, 30),
        "reviewtext": 'a "long",\r\ntext ' * 500,
    }
    feed = create_df(
        spark,
        schemas.REVIEW_FEED_SCHEMA,
        *[{"line_id": i, **record} for i in range(20)]
    )
    feed.write.parquet(table_path(str(tmp_path), "review_feed"))

    feed_dir = deliver_feed(spark, str(tmp_path), "review_feed")

    bytes_written = sum(
        file.stat().st_size for file in Path(feed_dir.removeprefix("file:")).iterdir()
    )
    assert 0 < bytes_written < 2 * len(record["reviewtext"])
    assert_same_rows(
        collect_tuples(feeds.scan_reviews(spark, feed_dir)), collect_tuples(feed)
    )
