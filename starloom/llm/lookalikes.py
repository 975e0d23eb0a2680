"""Made-up values that look like the real ones they stand for. Built-in functions only.

A mention's `surface` is how it is written. Its `value` is what makes it the same entity as another
mention: the digits of a number, an address in small letters, or a name in capitals. Stand-ins are
drawn for values and then written in the manner of each surface.
"""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from starloom.llm.corpus import let, nested_literal
from starloom.llm.names import SCRIPTS

# After so many colliding draws the format is taken to be used up, and stand-ins grow longer.
EXACT_FORMAT_ATTEMPTS = 4

_NUMERIC_KINDS = ("phone", "card", "national_id")
_CASE_INSENSITIVE_KINDS = ("email", "ipv6_address", "mac_address")
_LOWERCASE_CLASSES = [
    *(
        letters
        for script in SCRIPTS.values()
        for letters in (script.vowels, script.consonants)
    ),
    "àáâäèéêëìíîïòóôöùúûü",
    "çñ",
    "йъь",
    "άέήίόύώ",
]
# A character is replaced by one of its own class.
_CHAR_CLASSES = [
    digits,
    *_LOWERCASE_CLASSES,
    *(letters.upper() for letters in _LOWERCASE_CLASSES),
]
_HEX_CHAR_CLASSES = [digits, "abcdef", "ABCDEF"]


def normalize_entity(kind: Column, surface: Column) -> Column:
    """The form that all ways of writing one entity share."""
    return (
        when(kind.isin(*_NUMERIC_KINDS), regexp_replace(surface, r"\D", ""))
        .when(kind == "iban", replace(surface, lit(" ")))
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), lower(surface))
        .when(kind == "name", upper(surface))
        .otherwise(surface)
    )


def match_surface_format(kind: Column, surface: Column, stand_in: Column) -> Column:
    """The stand-in with the separators or the capitals of `surface`."""

    def cased(model: Column, character: Column) -> Column:
        return when(model != lower(model), upper(character)).otherwise(character)

    recased = _join_strings(
        zip_with(_split_chars(surface), _split_chars(stand_in), cased)
    )
    return (
        when(
            kind.isin(*_NUMERIC_KINDS),
            interleave(split(surface, r"\d"), _split_chars(stand_in)),
        )
        .when(kind == "iban", interleave(split(surface, r"\w"), _split_chars(stand_in)))
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), recased)
        .when((kind == "name") & (surface != upper(surface)), initcap(lower(stand_in)))
        .otherwise(stand_in)
    )


def interleave(gaps: Column, fillers: Column) -> Column:
    """The first gap, the first filler, the second gap and so on, as one string."""
    return _join_strings(
        zip_with(gaps, fillers, lambda gap, filler: concat_ws("", gap, filler))
    )


def generate_surrogate(
    kind: Column, value: Column, style: Column, seed: Column, attempt: int
) -> Column:
    """A value of the same kind, script and format, decided by `seed`.

    - An email address keeps its top-level domain and its pattern of letters and digits.
    - A card number keeps its network digit and an IBAN its country; check digits are valid.
    - An IP address is valid and keeps the width of each octet.
    - A street address keeps the width of its house number, which never starts with 0.
    - A name keeps its script and gender, and stays a given or a family name.
    """
    extra = max(attempt + 1 - EXACT_FORMAT_ATTEMPTS, 0)
    first = substring(value, 1, 1)
    rest = substr(value, lit(2))
    rest = concat(repeat(lit("0"), extra), rest)
    longer = concat(first, rest)
    leading_digit = when(first == "0", first).otherwise(
        _random_char(lit("2345678"), seed, -1)
    )
    top_level = regexp_extract(value, r"\.[^.]+$", 0)
    below_top = left(longer, length(longer) - length(top_level))
    card_body = concat(first, _scramble(substr(rest, lit(2)), seed))
    return (
        when(kind == "name", upper(_generate_name(value, style, seed, extra)))
        .when(kind == "email", concat(_scramble(below_top, seed), top_level))
        .when(
            kind == "ip_address",
            _generate_ip_address(value, seed, keep_widths=not extra),
        )
        .when(kind == "card", let(card_body, _append_luhn_digit))
        .when(kind == "iban", _generate_iban(value, seed))
        .when(
            kind.isin(*_NUMERIC_KINDS, "street"),
            concat(leading_digit, _scramble(rest, seed)),
        )
        .when(
            value.rlike(r"\A[\p{XDigit}:]+\z"),
            _scramble(longer, seed, _HEX_CHAR_CLASSES),
        )
        .otherwise(_scramble(longer, seed))
    )


def _scramble(
    value: Column, seed: Column, classes: list[str] = _CHAR_CLASSES
) -> Column:
    """Redraw every letter and digit within its class; letters of no class become Latin ones."""

    def redraw(character: Column, at: Column) -> Column:
        own = F.filter(
            nested_literal(classes, "array<string>"),
            lambda chars: chars.contains(character),
        )
        other = when(character.rlike(r"[\p{L}\p{N}]"), SCRIPTS["Latin"].consonants)
        drawn = let(
            coalesce(get(own, 0), other), lambda chars: _random_char(chars, seed, at)
        )
        return coalesce(drawn, character)

    return _join_strings(transform(_split_chars(value), redraw))


def _append_luhn_digit(number: Column) -> Column:
    """Append the Luhn digit."""

    def weighted(character: Column, at: Column) -> Column:
        product = character.cast("int") * (2 - at % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(_split_chars(reverse(number)), weighted)
    total = aggregate(terms, lit(0), lambda so_far, term: so_far + term)
    return concat(number, pmod(-total, lit(10)).cast("string"))


def _generate_iban(value: Column, seed: Column) -> Column:
    """Another account in the same country, with check digits by ISO 7064."""

    def carry(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    def checked(account: Column) -> Column:
        country = substring(value, 1, 2)
        remainder = aggregate(
            _split_chars(concat(account, country, lit("00"))), lit(0), carry
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    return let(_scramble(substr(value, lit(5)), seed), checked)


def _generate_ip_address(value: Column, seed: Column, keep_widths: bool) -> Column:
    def redraw(octet: Column, at: Column) -> Column:
        if not keep_widths:
            return _random_index(seed, at, lit(256)).cast("string")
        bounds = lit([1, 10, 100, 255])
        low = get(bounds, length(octet) - 1)
        high = get(bounds, length(octet))
        return (low + _random_index(seed, at, high - low)).cast("string")

    return array_join(transform(split(value, r"\."), redraw), ".")


def _generate_name(value: Column, style: Column, seed: Column, extra: int) -> Column:
    """A listed given name while those last; otherwise syllables with a fitting ending."""
    is_given = style.startswith("given")
    gender = substring_index(style, " ", -1)

    def one_of(by_gender: dict[str, list[str]]) -> Column:
        choices = nested_literal(by_gender, "map<string,array<string>>")[gender]
        return get(choices, _random_index(seed, -1, size(choices)))

    by_script = {}
    for name, script in SCRIPTS.items():
        consonant = script.consonants[0]
        vowel = script.vowels[0]
        stem = _scramble(
            lit(consonant.upper() + (vowel + consonant) * (2 + extra // 2)), seed
        )
        invented = concat(stem, one_of(script.given_endings))
        given = invented if extra else one_of(script.given_names)
        family = concat(stem, one_of(script.family_endings))
        by_script[name] = when(is_given, given).otherwise(family)
    in_own_script = [
        when(value.rlike(rf"^\p{{Is{name}}}"), by_script[name]) for name in SCRIPTS
    ]
    return coalesce(*in_own_script, by_script["Latin"])


def _random_index(seed: Column, at: Column | int, choices: Column) -> Column:
    return pmod(xxhash64(seed, lit(at)), choices).cast("int")


def _random_char(characters: Column, seed: Column, at: Column | int) -> Column:
    return substr(characters, _random_index(seed, at, length(characters)) + 1, lit(1))


def _split_chars(value: Column) -> Column:
    return split(value, "")


def _join_strings(parts: Column) -> Column:
    return array_join(parts, "")
