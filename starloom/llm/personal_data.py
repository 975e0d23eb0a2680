"""Finding personal data and secrets in a text, with built-in functions only.

Identifiers are found by their shape. A person is found by a form of address, or by a common given
name before another capitalised word; from then on each word of that name is a mention wherever it
stands in the same text, so "Smith" and "SMITH" alone are caught once "Anna Smith" was.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_union,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from starloom.llm.corpus import let, nested_literal
from starloom.llm.names import FEMALE_LAST_LETTERS, NEUTRAL_TITLES, SCRIPTS, TITLES

# Scripts without case are often written without spaces, so their letters do not continue a word.
_ALNUM = r"\p{LC}\p{Nd}"
_START = rf"(?<![{_ALNUM}])"
_END = rf"(?![{_ALNUM}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_HEX_PAIR = r"\p{XDigit}{2}"
_COMPRESSED_IPV6_TAIL = rf"(?::{_HEXTET}){{1,5}}"
_DOMAIN_LABEL = rf"[{_ALNUM}-]{{1,63}}+"
_NAME = r"\p{Lu}(?:'\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?"""
_STREET_TYPE = r"(?:Street|Road|Avenue|Lane|Boulevard|Terrace|Rd|Ave|Blvd)"


class IdentifierFormat(NamedTuple):
    """How one kind of identifier is written: the `value` to replace, between a `lead` and a
    `trail` that stay."""

    kind: str
    value: str
    lead: str = ""
    trail: str = ""

    def pattern(self) -> str:
        """What matches the lead and the value, where the trail follows."""
        return self.lead + self.value + (f"(?={self.trail})" if self.trail else "")


# Sixteen digits count as a card whatever their check digit, unless they read as a list of years.
IDENTIFIER_FORMATS = (
    IdentifierFormat(
        "email",
        rf"[{_ALNUM}][{_ALNUM}._%+-]{{0,254}}+@(?:{_DOMAIN_LABEL}\.){{1,8}}\p{{LC}}{{2,63}}",
    ),
    IdentifierFormat(
        "card", r"(?<!\d\.)(?!(?:(?:19|20)\d\d[ -]){2})\d{4}(?:[ -]?\d{4}){3}"
    ),
    IdentifierFormat("card", r"(?<!\d\.)3[47]\d\d[ -]?\d{6}[ -]?\d{5}"),
    IdentifierFormat("ip_address", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    IdentifierFormat(
        "ipv6_address",
        rf"(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}{_COMPRESSED_IPV6_TAIL})",
    ),
    IdentifierFormat(
        "mac_address",
        rf"(?<!\b{_HEX_PAIR}:){_HEX_PAIR}(?::{_HEX_PAIR}){{5}}(?!:{_HEX_PAIR})",
    ),
    IdentifierFormat(
        "street",
        rf"[1-9]\d{{0,4}}+(?: {_NAME}){{1,3}}?",
        trail=f" {_STREET_TYPE}{_END}",
    ),
    IdentifierFormat("iban", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?"),
    IdentifierFormat("national_id", r"\d{3}-\d\d-\d{4}"),
    IdentifierFormat(
        "phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", lead=r"(?:\+1[ .-]?)?"
    ),
    IdentifierFormat(
        "phone",
        r"\(?\d(?:\)?[ .-]?\d){6,12}(?!\.\d)",
        lead=r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
    ),
    IdentifierFormat("secret", r"[A-Z0-9]{16}", lead=r"(?:AKIA|ASIA)"),
    IdentifierFormat("secret", r"[A-Za-z0-9]{24,}+", lead=r"(?:gh[opsu]_|sk_live_)"),
    IdentifierFormat(
        "secret", r"[\w-]{8,}+\.[\w-]{15,}[A-Za-z0-9]", lead=r"eyJ[\w-]{8,1024}+\.eyJ"
    ),
    IdentifierFormat(
        "secret",
        r"[A-Za-z0-9+/\s]{31,}[A-Za-z0-9]",
        lead=r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----",
        trail=r"[+/=]{0,8}+\s{0,64}+-----END",
    ),
    IdentifierFormat(
        "secret",
        rf"""[^\s"',;]{{5,}}[{_ALNUM}]""",
        lead=rf"""{_SECRET_NAME}(?:= ?["']?|: ?(?:["']|(?=\S{{0,64}}\d)))""",
    ),
)


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


def _given_names(gender: str) -> list[str]:
    return [name for script in SCRIPTS.values() for name in script.given_names[gender]]


_GIVEN_NAMES = _given_names("female") + _given_names("male")
_TITLES = TITLES["female"] + TITLES["male"] + NEUTRAL_TITLES
_GENDER_BY_WORD = {
    word: gender
    for gender, titles in TITLES.items()
    for word in titles + _given_names(gender)
}
_LOWERCASE_TITLE_INITIALS = "".join(
    sorted({word[0] for word in _TITLES if word[0].islower()})
)
_PERSON_PATTERN = (
    rf"(?=[\p{{Lu}}{_LOWERCASE_TITLE_INITIALS}]){_START}(?=\S{{1,20}}+ \p{{Lu}})"
    rf"(?:(?:{_regex_alternation(_TITLES)} ){{1,3}}{_NAME}(?: {_NAME})?"
    rf"|(?:{_regex_alternation(_GIVEN_NAMES)} ){{1,3}}{_NAME}){_END}"
)
_IDENTIFIER_PATTERN = "|".join(shape.pattern() for shape in IDENTIFIER_FORMATS)


def find_mentions(text: Column) -> Column:
    """The mentions in order, as structs of `kind`, `lead`, `surface` and, for names, `style`.

    A style is `given` or `family`, a space, and `female` or `male`.
    """

    def mentions(names: Column) -> Column:
        found = regexp_extract_all(text, _mention_pattern(names), 0)
        return transform(found, lambda mention: _classify_mention(mention, names))

    return let(_extract_name_words(text), mentions)


def split_on_mentions(text: Column) -> Column:
    """The text before, between and after the mentions of `find_mentions`."""
    return split(text, let(_extract_name_words(text), _mention_pattern))


def _mention_pattern(names: Column) -> Column:
    in_capitals = transform(names["word"], lambda word: upper(word))
    longest_first = sort_array(array_union(names["word"], in_capitals), asc=False)
    choices = concat_ws("|", lit(_IDENTIFIER_PATTERN), longest_first)
    return concat(lit(f"{_START}(?:"), choices, lit(f"){_END}"))


def _extract_name_words(text: Column) -> Column:
    """The `word` and `style` of every word in the names of a text."""

    def styled(person: Column) -> Column:
        words = F.filter(person, lambda word: ~word.isin(_TITLES))
        genders = nested_literal(_GENDER_BY_WORD, "map<string,string>")
        shown = get(array_compact(transform(person, lambda word: genders[word])), 0)
        looks_female = get(words, 0).rlike(f"[{FEMALE_LAST_LETTERS}]$")
        gender = coalesce(shown, when(looks_female, "female").otherwise("male"))

        def describe(word: Column, at: Column) -> Column:
            is_given = (at < size(words) - 1) | ((at == 0) & word.isin(_GIVEN_NAMES))
            style = concat(when(is_given, "given ").otherwise("family "), gender)
            return struct(word.alias("word"), style.alias("style"))

        return transform(words, describe)

    people = array_distinct(regexp_extract_all(text, lit(_PERSON_PATTERN), 0))
    return flatten(transform(people, lambda person: let(split(person, " "), styled)))


def _classify_mention(mention: Column, names: Column) -> Column:
    def described(kind: str, lead: Column, style: Column) -> Column:
        surface = substr(mention, length(lead) + 1)
        fields = {"kind": lit(kind), "lead": lead, "surface": surface, "style": style}
        return struct(*[value.alias(name) for name, value in fields.items()])

    as_shapes = []
    for shape in IDENTIFIER_FORMATS:
        whole = rf"\A({shape.lead})(?:{shape.value})\z"
        found = described(shape.kind, regexp_extract(mention, whole, 1), lit(""))
        as_shapes.append(when(mention.rlike(whole), found))
    namesakes = F.filter(names, lambda name: upper(name["word"]) == upper(mention))
    style = array_max(namesakes["style"])
    return coalesce(*as_shapes, described("name", lit(""), style))
