"""Identity keys: organization name keys and repeatable 63-bit surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal-form words dropped from the end of a name key, repeatedly.
LEGAL_SUFFIXES = [
    "inc", "incorporated", "llc", "corp", "corporation", "co", "company",
    "ltd", "llp", "lp", "pllc", "pc", "na",
]

_PARENTHETICAL = r"\([^)]*\)"
_NOT_WORD_OR_SPACE = r"(?U)[^\p{L}\p{N}_\s]"
_SPACE_RUN = r"(?U)\s+"
_TRAILING_SUFFIXES = "(?:(?:^| )(?:" + "|".join(LEGAL_SUFFIXES) + "))+$"

# Largest 63-bit value: clears the sign bit of a 64-bit hash prefix.
_LOW_63_BITS = 0x7FFFFFFFFFFFFFFF


def name_key(name: Column, strip_suffixes: bool = True) -> Column:
    """Identity key of an organization or person name.

    NULL or empty gives ''. The text is lower-cased; each '(' through the next
    ')' becomes a space; any character that is not a Unicode letter, digit,
    underscore or white space becomes a space; white space collapses and is
    trimmed; then trailing legal-form words are dropped while any remain.
    """
    s = F.lower(F.coalesce(name, F.lit("")))
    s = F.regexp_replace(s, _PARENTHETICAL, " ")
    s = F.regexp_replace(s, _NOT_WORD_OR_SPACE, " ")
    s = F.trim(F.regexp_replace(s, _SPACE_RUN, " "))
    if strip_suffixes:
        s = F.regexp_replace(s, _TRAILING_SUFFIXES, "")
    return s


def surrogate_key(*parts: Column) -> Column:
    """Repeatable non-negative 63-bit key of the parts joined by '|'.

    SHA-1 of the UTF-8 text, first eight bytes read big-endian, top bit cleared.
    ``conv`` to base -10 yields the signed reading, so no cast can overflow.
    """
    digest = F.sha1(F.concat_ws("|", *parts))
    signed = F.conv(F.substring(digest, 1, 16), 16, -10).cast("bigint")
    return signed.bitwiseAND(F.lit(_LOW_63_BITS))


def activity_key(filing_uuid: Column, position: Column) -> Column:
    """Activity id from its filing and zero-based position."""
    return surrogate_key(filing_uuid, position.cast("string"))


def client_name_surrogate(name: Column) -> Column:
    """Negative client id for a client with no usable id, from its name key."""
    return -surrogate_key(F.lit("client"), name_key(name))
