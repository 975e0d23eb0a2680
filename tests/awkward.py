"""Generate small tables of edge-case values, with a third of the rows skewed to a few hot keys.

All names, text and malformed values here are synthetic test data.
"""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from starloom import schemas

NULL_TOKENS = [None, "", "nan", "N/A", "#N/A N/A"]
PRODUCT_IDS = [
    *[f"B{number:09}" for number in range(36)],
    *[
        "0000000007",
        "b000000001",
        "B000000001 ",
        "B000000001 |",
        "B000000002\n",
        "Ø000000003",
    ],
    *["Ａstral", "\U0001f600stral"],
]
REVIEWER_IDS = [
    *[f"R{number}" for number in range(30)],
    "r1",
    "R1 ",
    " R1",
    "None",
    'R,"2"',
]
NAMES = [None, "Ash", "ash", "Ash ", 'Kit "K", Jr', "Zoë", "Ａ", "\U0001f600", ""]
CATEGORIES = [None, "Shoes", "Shoes", "Shoes", "shoes", "Hats ", "", "Uncategorized"]
BRANDS = [None, "Acme", "Acme", "acme", "Acme ", "", "Ａ", "\U0001f600"]
PRICES = [
    None,
    0.0,
    -0.0,
    -3.0,
    1.5,
    1.5,
    7.25,
    19.99,
    120.0,
    math.nan,
    math.inf,
    -math.inf,
]
TEXTS = [
    *[
        "Great fit",
        "not good",
        "NOT, very good!",
        "unhappy",
        "gloves",
        "👍 but bad 👎",
        "plain",
    ],
    *[
        "very very awful bad",
        "good good bad",
        "isn't bad",
        "très élégant",
        "so-so",
        "good",
        "1 2",
    ],
    *[
        " ",
        "\t",
        "\u00a0\u2003",
        "\x1f",
        " nan",
        "None",
        'a "quote",\r\nand\\ more\n',
        "love\rit",
    ],
    *["very perfect", "poor", "good poor", "terrible waste", "nice " * 90],
]
RATINGS = [
    "1.0",
    "1.0",
    "2.0",
    "2.0",
    "2.5",
    "3.0",
    "4.2",
    "5.0",
    "5.0",
    "0.0",
    "-1.0",
    "9.9",
]
RAW_RATINGS = [
    "5",
    "1",
    "2.0",
    " 4 ",
    "+3",
    "4.25",
    "4.35",
    ".5",
    "5.",
    "9.94",
    "3e0",
    "-0.05",
]
RAW_RATINGS += ["2f", "4,5", "inf", "1e999", "five", "٣"]
# The first two fall in a DST gap and a DST overlap in the test session's time zone.
TIMESTAMPS = [
    datetime(2017, 10, 15, 0, 30),
    datetime(2018, 2, 17, 23, 30),
    datetime(1970, 1, 1),
]
TIMESTAMPS += [
    datetime(2024, 1, 1),
    datetime(2024, 3, 31),
    datetime(2024, 3, 31, 0, 0, 0, 250000),
]
TIMESTAMPS += [
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 1, 1),
    datetime(2025, 2, 3, 4, 5),
]
RAW_EPOCHS = [
    "1508027400",
    "1704067200",
    "1704067200.9",
    " 1.7040672e9",
    "1735689600",
    "-86400.5",
]
RAW_EPOCHS += ["0", "8999999999", "9e9", "1704067200000", "yesterday"]
DATES = [
    None,
    date(1999, 12, 31),
    date(2000, 1, 1),
    date(2030, 12, 30),
    date(2030, 12, 31),
]
DATES += [date(2017, 10, 15), date(2023, 3, 5), date(2024, 1, 1), date(2024, 3, 31)]
DATES += [date(2024, 2, 26) + timedelta(days) for days in range(9)]
RAW_DATES = [
    "03 4, 2024",
    "3  04,  2024",
    "02 29, 2024",
    "10 15, 2017",
    "12 30, 2030",
    "1 1, 2000",
]
RAW_DATES += [
    "12 31, 2030",
    "02 30, 2024",
    "13 1, 2024",
    " 03 4, 2024",
    "03 4, 2024\n",
    "1 1, 0000",
]
RAW_DATES += ["1 2, 0001", "10 10, 1582", "12 31, 9999"]
LOAD_TIMESTAMPS = [
    datetime(2020, 12, 31, 23),
    datetime(2021, 1, 1),
    datetime(2023, 6, 1, 4),
]
LOAD_TIMESTAMPS += [
    datetime(2024, 4, 2, 4),
    datetime(2024, 4, 2, 16),
    datetime(2025, 1, 1, 0, 0, 0, 1),
]
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 2, 27) + timedelta(hours=12 * step) for step in range(12)
]
BOUNDARY_TIMESTAMPS += [datetime(2023, 11, 1), datetime(2024, 5, 1)]
INGESTION_TIMESTAMPS = [
    datetime(2025, 6, 26, 4) + timedelta(hours=8 * step) for step in range(6)
]
INGESTION_TIMESTAMPS += [datetime(2025, 6, 28, 4, 0, 0, 123456)]
RAW_RANKS = [
    "{'Shoes': 12, 'Art': 1}",
    '{"Men\'s": -3.9}',
    "{'A': ' 512 '}",
    "{'A': '3.9'}",
    "{}",
]
RAW_RANKS += [
    "{'D\\xe9cor': 2147483648}",
    "{'': +7.}",
    "{'A': [1]}",
    "[14]",
    "731",
    "{'A': 1",
    "x",
]
RAW_RANKS += ["{'A': 1} {'B': 2}", "{'A': true}", "'text'", " ", "1, 2"]
RAW_CATEGORY_PATHS = [
    "[['Shoes', 'Men'], ['Art']]",
    "[['Shoes']]",
    "['Shoes', ['B']]",
    "[ [ 'Hats' ] ]",
]
RAW_CATEGORY_PATHS += [
    "[['']]",
    "['']",
    "[]",
    "[[], ['B']]",
    "[3]",
    "[[3]]",
    "[[['A']]]",
    "[['Sho",
]
RAW_CATEGORY_PATHS += [
    "{'A': 1}",
    "[['Kids\\' 12\" \\\\x41 \\u00e9\\n']]",
    "['[\"x\"]']",
]
RAW_VOTES = [
    "[2, 3]",
    "[2,5]",
    "[ 7 , 7 ]",
    "[0, 0]",
    "[4, 3]",
    "[1, 1234567890]",
    "[4",
    " [1, 1]",
]
RAW_PRICES = [
    "19.99",
    "19.99",
    "$1,204.50",
    "$ 6",
    "-4",
    "$7.50 - $12.00",
    "$",
    "€9",
    "1d",
    "1e2",
]
LEXICON = {
    "good": ("0.60", None),
    "great": ("0.80", None),
    "perfect": ("1.00", None),
    "élégant": ("0.61", None),
    "plain": ("0.00", None),
    "poor": ("-0.60", None),
    "bad": ("-0.70", None),
    "awful": ("-0.90", "1.40"),
    "not": (None, "-0.50"),
    "isn't": (None, "-0.50"),
    "very": (None, "1.30"),
    "Nice": ("0.50", None),
    "fit": (None, None),
}


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables for a data directory, deterministically for a given seed."""
    generator = _RandomDataGenerator(seed)
    reviews = [generator.landed_review() for _ in range(900)]
    product_versions = [generator.product_version(index) for index in range(140)]
    reviewer_versions = [generator.reviewer_version() for _ in range(110)]
    product_feed = generator.feed(generator.raw_product, 330)
    # Add an export in which no record has a product ID.
    product_feed.append(
        {
            "line_id": 10**12,
            "delivered_at": INGESTION_TIMESTAMPS[4] + timedelta(hours=1),
        }
    )
    return {
        "review_feed": generator.feed(generator.raw_review, 500),
        "product_feed": product_feed,
        "review_files": generator.files(
            generator.raw_review, {"overall": ["9.95", "-12"], "x y": ["1"]}
        ),
        "product_files": generator.files(
            generator.raw_product,
            {
                "sales_category": ["Own", "nan"],
                "sales_rank": ["7.9", "3e9", "first", ""],
                "first_category": ["Own", ""],
            },
        ),
        "landed_reviews": _deduplicate(reviews, schemas.REVIEW_KEY),
        "landed_products": [
            generator.landed_product(key) for key in PRODUCT_IDS if "03" not in key
        ],
        "product_versions": _deduplicate(
            product_versions, ["product_id", "valid_from"]
        ),
        "reviewer_versions": reviewer_versions + reviewer_versions[:15],
        "sentiment_lexicon": [
            {
                "word": word,
                "polarity": _to_decimal(polarity),
                "factor": _to_decimal(factor),
            }
            for word, (polarity, factor) in LEXICON.items()
        ],
    }


class _RandomDataGenerator(random.Random):
    def hot(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def raw(self, values: list):
        return self.choice(NULL_TOKENS) if self.random() < 0.08 else self.hot(values)

    def related(self) -> str:
        relations = ["also_bought", "also_viewed", "bought_together", "odd 'name'"]
        ids_by_relation = {
            relation: [
                self.hot([*PRODUCT_IDS, 5, ["B000000004"], "X"]) for _ in range(size)
            ]
            for relation, size in zip(relations, (5, 1, 1, 2))
            if self.random() < 0.45
        }
        text = repr({**ids_by_relation, "note": "B000000005"})
        return self.choice(
            [text] * 8 + [text[:-2], repr(list(ids_by_relation.values()))]
        )

    def landed_review(self) -> dict:
        return {
            "reviewer_id": self.hot([*REVIEWER_IDS, ""]),
            "product_id": self.hot(PRODUCT_IDS),
            "reviewer_name": self.choice(NAMES[:3] * 3 + NAMES),
            "rating": Decimal(self.choice(RATINGS)),
            "review_summary": self.raw(TEXTS),
            "sentiment": self.hot(
                ["Negative", "Positive", "Neutral", "None", "positive", None]
            ),
            "unix_review_timestamp": self.choice(TIMESTAMPS),
            "review_timestamp": self.choice(DATES),
            "ingestion_timestamp": self.choice(LOAD_TIMESTAMPS),
        }

    def landed_product(self, product_id: str) -> dict:
        return {
            "product_id": product_id,
            "sales_category": self.choice(CATEGORIES),
            "sales_rank": self.choice([None, 1, 2, 2, 30, -7, 2**31 - 1]),
            "first_category": self.hot(CATEGORIES),
            "product_title": self.raw(TEXTS),
            "product_description": self.choice([None, "", "long " * 9000]),
            "product_price": self.choice(PRICES),
            "related_products": self.related(),
            "product_brand": self.choice(BRANDS),
            "ingestion_timestamp": self.choice(LOAD_TIMESTAMPS),
        }

    def validity(self) -> dict:
        start = self.choice(BOUNDARY_TIMESTAMPS)
        return {
            "valid_from": start,
            "valid_to": self.hot([None, *BOUNDARY_TIMESTAMPS]),
            "updated_at": start,
        }

    def product_version(self, index: int) -> dict:
        return {
            "scd_id": f"p{index}",
            "product_id": self.hot(PRODUCT_IDS),
            "product_title": self.choice([None, TEXTS[0]]),
            "category": self.choice(["Shoes", "Uncategorized", ""]),
            "brand": self.choice(BRANDS[:4]),
            "product_price": self.choice(PRICES),
            **self.validity(),
        }

    def reviewer_version(self) -> dict:
        return {
            "scd_id": f"r{self.randrange(60)}",
            "reviewer_id": self.hot([*REVIEWER_IDS[:-8], "gone"]),
            "reviewer_name": self.choice(NAMES),
            **self.validity(),
        }

    def raw_review(self) -> dict:
        column_values = [
            REVIEWER_IDS,
            PRODUCT_IDS,
            NAMES,
            RAW_VOTES,
            TEXTS[::-1],
            RAW_RATINGS,
            TEXTS,
        ]
        column_values += [RAW_EPOCHS, RAW_DATES]
        return dict(zip(schemas.RAW_REVIEW_COLUMNS, map(self.raw, column_values)))

    def raw_product(self) -> dict:
        column_values = [
            ["007"],
            PRODUCT_IDS,
            RAW_RANKS,
            ["x.jpg"],
            RAW_CATEGORY_PATHS,
            ["Boot"],
            TEXTS,
            RAW_PRICES,
        ]
        column_values += [[self.related()], ["Acme"] * 9 + ["acme"]]
        return dict(zip(schemas.RAW_PRODUCT_COLUMNS, map(self.raw, column_values)))

    def feed(self, make_record, count: int) -> list[dict]:
        line_ids = self.sample(range(-50, 10**6), count)
        return [
            {
                "line_id": i,
                "delivered_at": self.hot(INGESTION_TIMESTAMPS),
                **make_record(),
            }
            for i in line_ids
        ]

    def files(self, make_record, extra_columns: dict) -> list[dict]:
        bodies = [
            "",
            "\n\r\n",
            *[self.file_body(make_record, extra_columns) for _ in range(24)],
        ]
        return [
            {
                "file_id": file_id,
                "delivered_at": self.choice(INGESTION_TIMESTAMPS + LOAD_TIMESTAMPS),
                "body": body,
            }
            for file_id, body in enumerate(bodies + bodies[-3:], start=-1)
        ]

    def file_body(self, make_record, extra_columns: dict) -> str:
        sampled_columns = {
            name: values
            for name, values in extra_columns.items()
            if self.random() < 0.3
        }
        header = list({**make_record(), **sampled_columns})
        self.shuffle(header)
        header = header[self.choice([0, 0, 1]) :]
        line_ending = self.choice(["\n", "\r\n"])
        lines = [header]
        for _ in range(self.randrange(9)):
            record = {
                **make_record(),
                **{
                    name: self.choice(values)
                    for name, values in sampled_columns.items()
                },
            }
            lines.append(
                [record[name] for name in header][: self.choice([99] * 6 + [0, 3])]
            )
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        return line_ending.join(
            _format_csv_line(line, quoting) for line in lines
        ) + self.choice(["", line_ending])


def _format_csv_line(cells: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def _deduplicate(rows: list[dict], key: list[str]) -> list[dict]:
    return list({tuple(row[name] for name in key): row for row in rows}.values())


def _to_decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)
