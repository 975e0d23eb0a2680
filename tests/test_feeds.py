"""Tests that CSV feeds written as raw bytes are parsed losslessly, using synthetic reviews."""

import random

import pytest
from starloom.sources import feeds
from starloom.streaming.loads import ReviewIngestion
from tests.support import collect_tuples

HEADER = b"reviewerid,asin,overall,unixreviewtime,summary"
FILES = {
    "crlf header": HEADER + b"\r\nA1,P,5,0,x\nA2,P,5,0,y\nA3,P,5,0,z\n",
    "crlf record": HEADER + b"\nB1,P,5,0,x\r\nB2,P\r\n\r\n",
    "quoted breaks": HEADER
    + b'\r\nC1,P,5,0,"a\r\nb"\r\nC2,P,5,0,"a\r"\r\nC3,P,5,0,"a\r"\n',
    "nul": HEADER + b'\nD1,P,5,0,"q""\x00,z"\nD2,"P\r",,,\r\nD3,"P\r"',
}
EXPECTED_RECORDS = [
    ("A1", "P", "x"),
    ("A2", "P", "y"),
    ("A3", "P", "z"),
    ("B1", "P", "x"),
    ("B2", "P", None),
    ("C1", "P", "a\r\nb"),
    ("C2", "P", "a\r"),
    ("C3", "P", "a\r"),
    ("D1", "P", 'q"\x00,z'),
    ("D2", "P\r", None),
    ("D3", "P\r", None),
]


def write_files(folder, files):
    folder.mkdir()
    for name, content in files.items():
        (folder / f"{name}.csv").write_bytes(content)
    return str(folder)


def in_a_stream(warehouse, folder):
    ReviewIngestion(warehouse, HEADER.decode().split(",")).catch_up(folder)


@pytest.mark.parametrize("land", [in_a_stream])
def test_parses_mixed_line_endings_quoted_newlines_and_nul_bytes(
    warehouse, tmp_path, land
):
    land(warehouse, write_files(tmp_path / "in", FILES))
    landed_df = warehouse.landed_reviews.read().select(
        "reviewer_id", "product_id", "review_summary"
    )
    assert sorted(collect_tuples(landed_df)) == EXPECTED_RECORDS


@pytest.mark.parametrize(
    "land, content, complaint",
    [
        (in_a_stream, HEADER + b"\nR,P,5,0,x,\n", "more cells than the header"),
        (in_a_stream, b"who,what,stars,when,title\nR,P,5,0,x\n", "does not conform"),
    ],
)
def test_malformed_csv_fails_ingestion(warehouse, tmp_path, land, content, complaint):
    with pytest.raises(Exception, match=complaint):
        land(warehouse, write_files(tmp_path / "in", {"bad": content}))
    assert warehouse.landed_reviews.read().isEmpty()


def test_header_inside_quoted_field_is_read_as_data(spark, tmp_path):
    quoted = b"see\n" + HEADER + b"\nabove"
    folder = write_files(
        tmp_path / "in", {"one": HEADER + b'\nR,P,5,0,"' + quoted + b'"\n'}
    )
    assert collect_tuples(feeds.scan_reviews(spark, folder).select("summary")) == [
        (quoted.decode(),)
    ]


def test_header_mismatch_in_one_file_fails_scan(spark, tmp_path):
    swapped = b"asin,reviewerid,overall,unixreviewtime,summary\nP,R,5,0,x\n"
    with pytest.raises(ValueError, match="does not conform"):
        feeds.scan_reviews(
            spark, write_files(tmp_path / "in", {**FILES, "swapped": swapped})
        )


@pytest.mark.parametrize("multi_line", [True, False])
def test_random_fields_round_trip_in_file_larger_than_read_buffer(
    spark, tmp_path, multi_line
):
    rng, characters = random.Random(0), 'ab "",,\r\x00\\#\té' + "\n" * multi_line
    content, expected = "asin,title,brand\r\n", []
    for i in range(100_000):
        fields = [f"{i:06}"]
        fields += [
            "".join(rng.choices(characters, k=rng.randrange(6))) for _ in range(i % 3)
        ]
        expected.append(tuple(field or None for field in (fields + ["", ""])[:3]))
        quoted = [
            '"' + f.replace('"', '""') + '"' if set(f) & set('",\r\n') else f
            for f in fields
        ]
        content += ",".join(quoted) + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
    folder = write_files(tmp_path / "in", {"large": content.encode()})

    feed = feeds.scan_products(spark, folder, multi_line=multi_line)

    assert sorted(collect_tuples(feed.select("asin", "title", "brand"))) == expected


def test_backlog_is_split_into_batches_by_max_batch_bytes(warehouse, tmp_path):
    folder = write_files(tmp_path / "in", dict(list(FILES.items())[:2]))
    ReviewIngestion(
        warehouse, HEADER.decode().split(","), max_batch_bytes=100
    ).catch_up(folder)
    loads = warehouse.table("review_loads").read().collect()
    assert sorted(load.rows_read for load in loads) == [2, 3]
