"""Surrogate key hashing and ID format validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    md5,
    octet_length,
    substr,
    unhex,
    when,
)

# Substituted for nulls before hashing. Matches dbt-utils, so keys generated there stay valid.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
_DIGEST_BYTES = 16
_NON_DIGEST_PREFIX = " " * (_DIGEST_BYTES + 1)


def surrogate_key(*columns: Column) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined with hyphens."""
    string_cols = [
        coalesce(column.cast("string"), lit(NULL_KEY_PLACEHOLDER)) for column in columns
    ]
    return md5(concat_ws("-", *string_cols))


def pack_key(key: Column) -> Column:
    """Pack an MD5 hex key into 16 bytes, since hex digits compress poorly in a shuffle.

    Any other string is stored in full after a prefix longer than a digest, so keys never collide.
    """
    is_digest = (octet_length(key) == 2 * _DIGEST_BYTES) & (
        lower(F.hex(unhex(key))) == key
    )
    prefixed = concat(lit(_NON_DIGEST_PREFIX), key).cast("binary")
    return when(is_digest, unhex(key)).otherwise(prefixed)


def unpack_key(packed_key: Column) -> Column:
    """Restore the original string from a key packed by `pack_key`."""
    unprefixed = substr(packed_key, lit(len(_NON_DIGEST_PREFIX) + 1)).cast("string")
    return when(
        length(packed_key) == _DIGEST_BYTES, lower(F.hex(packed_key))
    ).otherwise(unprefixed)


def version_id(key: Column, valid_from: Column) -> Column:
    """Return the MD5 hex digest that identifies one version of a key in an SCD Type 2 history."""
    return md5(concat_ws("|", key.cast("string"), valid_from.cast("string")))


def is_product_id(text: Column) -> Column:
    """Check whether the text is exactly ten uppercase ASCII letters or digits. Null yields null."""
    return text.rlike(r"\A[A-Z0-9]{10}\z")
