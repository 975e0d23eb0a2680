"""Pure-Python reference implementation of the cleaning rules, used to verify the Spark jobs."""

import ast
import csv
import io
import math
import re
import warnings
from datetime import datetime, timedelta

from starloom.functions.cells import MISSING_MARKERS

csv.field_size_limit(2**30)


def present(cell):
    return None if cell in MISSING_MARKERS else cell


def number(cell):
    if cell is None or not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", cell, re.A
    ):
        return None
    return float(cell) if math.isfinite(float(cell)) else None


def parse_epoch_timestamp(cell):
    value = number(cell)
    seconds = int(value) if value is not None and abs(value) < 9e9 else 0
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def parse_literal(cell):
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            value = ast.literal_eval(cell)
    except (SyntaxError, ValueError, TypeError):
        return None
    return value if isinstance(value, (dict, list, str, int, float)) else None


def whole(value):
    try:
        return int(value) if -(2**31) <= int(value) < 2**31 else None
    except (TypeError, ValueError):
        return None


def first_category(cell):
    paths = parse_literal(cell)
    first_path = paths[0] if isinstance(paths, list) and paths else None
    if isinstance(first_path, list):
        return first_path[0] if first_path and isinstance(first_path[0], str) else None
    return first_path if first_path and isinstance(first_path, str) else None


def parse_csv(body):
    """Parse CSV text into a header and records, converting missing values to None."""
    header, *lines = [
        line for line in csv.reader(io.StringIO(body, newline="")) if line
    ] or [[]]
    return header, [dict(zip(header, map(present, line))) for line in lines]


def get_related_product_pairs(products, *relations):
    """Return ID pairs for the given relations, excluding unknown products and self-references."""
    known_ids = {product["product_id"] for product in products}
    pairs = set()
    for product in products:
        ids_by_relation = parse_literal(product["related_products"])
        for relation in relations if isinstance(ids_by_relation, dict) else ():
            related_ids = ids_by_relation.get(relation)
            for related_id in related_ids if isinstance(related_ids, list) else ():
                if (
                    isinstance(related_id, str)
                    and related_id in known_ids
                    and related_id != product["product_id"]
                ):
                    pairs.add((product["product_id"], related_id))
    return pairs
