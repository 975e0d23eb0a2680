"""Parse cells containing Python-style literals, such as `{'Shoes': 12}` or `[['A', 'B']]`.

Spark's JSON parser already accepts single quotes. The little syntax it does not support is
rewritten first, and values are parsed as variants to distinguish the number 5 from the string '5'.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    transform,
    transform_values,
    try_variant_get,
    when,
)

from starloom.functions.cells import NUMBER_PATTERN

_STRING_PATTERN = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_LITERAL_TOKENS_PATTERN = (
    rf"(?s)\A(?:[\s\[\]{{}},:]++|{_STRING_PATTERN}|{NUMBER_PATTERN}(?![\w.+-]))++\z"
)

_UNESCAPED_PREFIX = r"(?<!\\)((?:\\\\)*+)"
_ESCAPES_TO_JSON = (
    (rf"{_UNESCAPED_PREFIX}\\x", r"$1\\u00"),
    (rf"""{_UNESCAPED_PREFIX}\\(?![\\'"bfnrtu])""", r"$1\\\\"),
)
# JSON does not allow `+3`, `5.` or `.5`. The rewrite rules also match strings in order to skip them.
_NON_JSON_NUMBER_PATTERN = r"\+[\d.]|\d\.(?!\d)|(?<!\d)\.\d"
_NUMBERS_TO_JSON = (
    (rf"(?s)({_STRING_PATTERN})|\+|\.(?!\d)", "$1"),
    (
        rf"""(?s)\G(?<before>(?:{_STRING_PATTERN}|[^'".]++|(?<=\d)\.)*+)\.""",
        "${before}0.",
    ),
)
_JSON_OPTIONS = {
    "allowNumericLeadingZeros": "true",
    "allowUnquotedControlChars": "true",
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `body` or the optimized plan references it."""
    return transform(array(value), lambda x: body(x))[0]


def _apply_rewrite_rules(
    text: Column, condition: Column, rules: tuple[tuple[str, str], ...]
) -> Column:
    rewritten = text
    for pattern, replacement in rules:
        rewritten = regexp_replace(rewritten, pattern, replacement)
    return when(condition, rewritten).otherwise(text)


def _parse_literal(cell: Column, data_type: str) -> Column:
    """Parse the cell as `data_type`, returning null if it is malformed or of another type.

    The JSON parser ignores trailing content after a complete value. To detect it, the cell is
    parsed as the first element of `[cell, null]` and accepted only if the next element is that
    null sentinel, which a valid cell cannot contain.
    """
    json_text = _apply_rewrite_rules(cell, cell.contains("\\"), _ESCAPES_TO_JSON)
    has_non_json_number = (cell.contains(".") | cell.contains("+")) & cell.rlike(
        _NON_JSON_NUMBER_PATTERN
    )
    json_text = _apply_rewrite_rules(json_text, has_non_json_number, _NUMBERS_TO_JSON)
    wrapped = when(
        cell.rlike(_LITERAL_TOKENS_PATTERN), concat(lit("["), json_text, lit(",null]"))
    )

    def unwrap_if_fully_parsed(items: Column) -> Column:
        sentinel = get(items, 1)
        has_sentinel = (
            is_variant_null(sentinel) if data_type == "variant" else sentinel.isNull()
        )
        return when((size(items) == 2) & has_sentinel, get(items, 0))

    return _let(
        from_json(wrapped, f"array<{data_type}>", _JSON_OPTIONS), unwrap_if_fully_parsed
    )


def _variant_to_string(value: Column) -> Column:
    """Return the variant's value if it is a string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def _variant_to_int(value: Column) -> Column:
    """Cast a number (truncated) or quoted integer to a 32-bit int, returning null on overflow."""
    is_unquoted_or_integer = coalesce(
        _variant_to_string(value).rlike(r"\A\s*[+-]?\d+\s*\z"), lit(True)
    )
    return when(is_unquoted_or_integer, value.try_cast("double").try_cast("int"))


def is_literal(cell: Column) -> Column:
    """Check whether the entire cell is a single well-formed number, string, list or dict."""
    return _parse_literal(cell, "variant").isNotNull()


def extract_sales_rank(cell: Column) -> Column:
    """Extract the first dict entry as `struct(category, rank)`; null unless it is a non-empty dict.

    If the value cannot be cast to an integer, the rank is null but the category is kept.
    """
    return _let(
        get(map_entries(_parse_literal(cell, "map<string, variant>")), 0),
        lambda entry: when(
            entry.isNotNull(),
            struct(
                entry["key"].alias("category"),
                _variant_to_int(entry["value"]).alias("rank"),
            ),
        ),
    )


def extract_first_category(cell: Column) -> Column:
    """Extract the first category from a list of category paths or from a single flat path."""
    return _let(
        get(_parse_literal(cell, "array<variant>"), 0),
        lambda first: coalesce(
            when(_variant_to_string(first) != "", _variant_to_string(first)),
            _variant_to_string(try_variant_get(first, "$[0]", "variant")),
        ),
    )


def extract_category_paths(cell: Column) -> Column:
    """Extract nested lists as arrays of category names. A list starting with a string is one path.

    Each path is truncated before its first empty or non-string element.
    """

    def extract_names(path: Column) -> Column:
        names = transform(
            path, lambda item: coalesce(_variant_to_string(item), lit(""))
        )
        terminated_names = array_append(names, "")
        return _let(
            terminated_names, lambda arr: F.slice(arr, 1, array_position(arr, "") - 1)
        )

    def extract_paths(items: Column) -> Column:
        nested_paths = array_compact(
            transform(items, lambda item: item.try_cast("array<variant>"))
        )
        is_flat = _variant_to_string(get(items, 0)).isNotNull()
        return transform(
            when(is_flat, array(items)).otherwise(nested_paths), extract_names
        )

    return _let(_parse_literal(cell, "array<variant>"), extract_paths)


def extract_named_lists(cell: Column) -> Column:
    """Parse a dict of lists as `map<string, array<string>>`.

    Non-list values and non-string elements become null, so positions are preserved.
    """
    return transform_values(
        _parse_literal(cell, "map<string, variant>"),
        lambda _, value: transform(
            value.try_cast("array<variant>"), _variant_to_string
        ),
    )
