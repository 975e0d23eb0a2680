"""Unicode-aware tokenization and blank-text checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
)

WORD_PATTERN = r"[\p{L}\p{Nd}']+"


def has_text(text: Column) -> Column:
    """Check whether the text contains anything other than Unicode whitespace. Null yields null."""
    return text.rlike(r"\P{IsWhite_Space}")


def words(text: Column) -> Column:
    """Tokenize the lowercased text into runs of letters, digits and apostrophes, in order."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def bigrams(tokens: Column) -> Column:
    """Return space-joined bigrams. Pass a materialized column, as it is evaluated once per token."""
    next_tokens = F.slice(tokens, 2, greatest(size(tokens), lit(0)))
    return transform(
        next_tokens, lambda token, i: concat_ws(" ", get(tokens, i), token)
    )
