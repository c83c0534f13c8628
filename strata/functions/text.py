"""Text analysis as column expressions: markup stripping, tokens, trigrams, patterns.

Analyzers (all lower-case their tokens after splitting):

* ``standard``   maximal runs of Unicode letters and digits.
* ``simple``     maximal runs of Unicode letters.
* ``whitespace`` maximal runs of non-space characters (case kept).
* ``keyword``    the whole value as one token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD_TOKEN = r"[\p{L}\p{N}]+"
SIMPLE_TOKEN = r"\p{L}+"
WHITESPACE_TOKEN = r"(?U)[\S\u00a0\u2007\u202f]+"  # no-break spaces join words

# Markup: script and style blocks vanish with their content, any other tag
# becomes a space; named entities below and numeric ones are decoded once.
_BLOCKS = r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>"
_TAG = r"(?s)<[a-zA-Z/!?][^>]*>"
_ENTITY = r"&(amp|lt|gt|quot|nbsp|#[0-9]+|#[xX][0-9a-fA-F]+);"
_MARK = "\u0001"
# The decoded text of each named entity.
NAMED_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": "\"", "nbsp": "\u00a0"}


def _numeric_entity(name: Column) -> Column:
    """The character that ``#65`` or ``#x41`` names; U+FFFD where there is no such character."""
    is_hex = F.lower(F.substring(name, 1, 2)) == "#x"
    digits = F.regexp_replace(name, "^#[xX]?0*", "")
    number = F.when(F.length(digits) > 8, None).when(is_hex, F.conv(digits, 16, 10).try_cast("bigint")).otherwise(digits.try_cast("bigint"))
    exists = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    known = F.when(exists, number).otherwise(0xFFFD)
    return F.decode(F.unhex(F.lpad(F.hex(known), 8, "0")), "UTF-32")


def decode_entities(text: Column) -> Column:
    """Decode HTML entities in one pass, so '&amp;lt;' gives '&lt;' and not '<'."""
    marked = F.regexp_replace(text, _ENTITY, f"{_MARK}$1{_MARK}")
    parts = F.split(marked, _MARK)

    def piece(x: Column, i: Column) -> Column:
        name = x
        named = F.create_map(*[a for k, v in NAMED_ENTITIES.items() for a in (F.lit(k), F.lit(v))])[name]
        return F.when(i % 2 == 0, x).otherwise(F.coalesce(named, _numeric_entity(name)))

    return F.when(text.isNull(), None).otherwise(F.array_join(F.transform(parts, piece), ""))


def strip_markup(text: Column) -> Column:
    """Remove script/style blocks, turn tags into spaces, then decode entities."""
    no_blocks = F.regexp_replace(text, _BLOCKS, " ")
    no_tags = F.regexp_replace(no_blocks, _TAG, " ")
    return decode_entities(no_tags)


def tokens(text: Column, analyzer: str = "standard") -> Column:
    """Array of tokens of ``text``; null text gives an empty array."""
    if analyzer == "keyword":
        return F.when(text.isNull(), F.array().cast("array<string>")).otherwise(F.array(text))
    pattern = {"standard": STANDARD_TOKEN, "simple": SIMPLE_TOKEN, "whitespace": WHITESPACE_TOKEN}[analyzer]
    raw = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
    if analyzer == "whitespace":
        return raw
    return F.transform(raw, lambda t: F.lower(t))


def query_terms(query: str, analyzer: str = "standard") -> Column:
    """Distinct analysed terms of a constant query string (constant-folded by Catalyst)."""
    return F.array_distinct(tokens(F.lit(query), analyzer))


def trigrams(text: Column) -> Column:
    """Distinct trigrams of lower-cased text: each alphanumeric word padded with
    two spaces before and one after, then every 3-character window."""
    words = F.regexp_extract_all(F.lower(F.trim(text)), F.lit(STANDARD_TOKEN), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)),
    )
    return F.array_distinct(F.flatten(grams))


def glob_to_like(pattern: str) -> str:
    """Translate a glob (``*`` any run, ``?`` one character) into a LIKE pattern."""
    out = []
    for ch in pattern:
        if ch in "%_\\":
            out.append("\\" + ch)
        elif ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        else:
            out.append(ch)
    return "".join(out)
