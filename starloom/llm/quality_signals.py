"""Counts that describe how a text is written, as built-in expressions over the whole text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.corpus import WORD_PATTERN, let, words

SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
UPPERCASE_PATTERN = r"\p{Lu}"
REPEAT_WINDOW = 8


def text_signals(text: Column) -> Column:
    """A struct of counts, all 0 for an empty text. `text` must not be null.

    - `n_words`, and `word_chars`: the code points in them.
    - `n_symbols`, `n_non_letters`, `n_capitals`: such characters in words.
    - `n_lines`: lines with a word. `n_dup_lines`: those equal to an earlier line.
    - `n_repeat_words`: words inside any 8-word window that occurs more than once.
    - `n_echo_words`: words equal to the word before them.
    """

    def counts(tokens: Column, lines: Column) -> Column:
        found = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_non_letters": regexp_count(text, lit(NON_LETTER_PATTERN)),
            "n_capitals": regexp_count(text, lit(UPPERCASE_PATTERN)),
            "n_echo_words": size(
                F.filter(tokens, lambda word, at: word == get(tokens, at - 1))
            ),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in found.items()]
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda tokens: let(worded_lines, lambda lines: counts(tokens, lines)),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Most texts are cleared by their window hashes; the rest sort and compare the windows."""
    window_count = size(tokens) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), window_count)

    def window(at: Column) -> Column:
        return F.slice(tokens, at, REPEAT_WINDOW)

    def described(at: Column) -> Column:
        return struct(xxhash64(window(at)), window(at).alias("words"), at.alias("at"))

    hashes = transform(starts, lambda at: xxhash64(window(at)))
    repeated_starts = let(
        sort_array(transform(starts, described)), _duplicate_window_starts
    )
    return (
        when(window_count < 2, 0)
        .when(size(array_distinct(hashes)) == window_count, 0)
        .otherwise(let(repeated_starts, _count_covered_words))
    )


def _duplicate_window_starts(windows: Column) -> Column:
    def has_twin(window: Column, at: Column) -> Column:
        before, after = (get(windows, at + step)["words"] for step in (-1, 1))
        return (window["words"] == before) | (window["words"] == after)

    return sort_array(F.filter(windows, has_twin)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Each window adds its words up to where the next one starts."""
    added = transform(
        starts, lambda start, at: least(lit(REPEAT_WINDOW), get(starts, at + 1) - start)
    )
    return aggregate(added, lit(0), lambda total, count: total + count)
