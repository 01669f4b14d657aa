"""Key/value fields from the first table of an HTML page, with built-in regex functions.

Node pages list a node's properties as a two-column table. The first
``<table>`` element (tag names in any case) is split into rows and cells; it
is usable only if every row has exactly two cells. Cell text has its tags
removed, HTML entities decoded and outer white space trimmed. A repeated key
keeps its last value. Nested tables are not supported.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakelens.functions.chain import col_

_TABLE = r"(?is)<table\b[^>]*>(.*?)(?:</table\s*>|$)"
_ROW = r"(?is)<tr\b[^>]*>(.*?)(?:</tr\s*>|(?=<tr\b)|$)"
_CELL = r"(?is)<t[dh]\b[^>]*>(.*?)(?:</t[dh]\s*>|(?=<t[dh]\b)|$)"

# The standard named references, such as 'amp;', as a map from name to text.
_NAMES = json.dumps({name[:-1]: text for name, text in html5.items() if name.endswith(";")})

_REFERENCE_OR_TEXT = r"&#[0-9]+;|&#[xX][0-9A-Fa-f]+;|&[A-Za-z][A-Za-z0-9]*;|[^&]+|&"


def decode_entities(text: str | Column) -> Column:
    """Replace each character reference by its text, once; unknown ones stay."""
    names = F.from_json(F.lit(_NAMES), "map<string,string>")

    def one(part: Column) -> Column:
        body = F.substring_index(F.substr(part, F.lit(2)), ";", 1)
        hexadecimal = F.lower(body).startswith("#x")
        digits = F.ltrim(F.translate(F.lower(body), "#x", "  "))
        code = F.when(hexadecimal, F.conv(digits, 16, 10)).otherwise(digits).try_cast("long")
        char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        numeric = F.when(code.between(1, 0x10FFFF), char)
        known = F.when(body.startswith("#"), numeric).otherwise(F.try_element_at(names, body))
        return F.when(part.startswith("&") & part.endswith(";"), F.coalesce(known, part)).otherwise(part)

    return F.array_join(F.transform(F.regexp_extract_all(col_(text), F.lit(_REFERENCE_OR_TEXT), 0), one), "")


def cell_text(cell: Column) -> Column:
    without_tags = F.regexp_replace(cell, r"<[^>]*>", "")
    decoded = decode_entities(without_tags)
    return F.regexp_replace(decoded, r"^[\s ]+|[\s ]+$", "")


def first_table_rows(html: str | Column) -> Column:
    """Rows of the first table as arrays of raw cell HTML; NULL without a table."""
    h = col_(html)
    table = F.regexp_extract(h, _TABLE, 1)
    rows = F.regexp_extract_all(table, F.lit(_ROW), 1)
    cells = F.transform(rows, lambda r: F.regexp_extract_all(r, F.lit(_CELL), 1))
    return F.when(h.rlike(r"(?i)<table\b"), cells)


def table_ok(rows: Column) -> Column:
    """The first table exists and every row has exactly two cells."""
    return F.coalesce(rows.isNotNull() & F.forall(rows, lambda r: F.size(r) == 2), F.lit(False))


def key_values(rows: Column) -> Column:
    """Rows of a usable table as an array of (key, value) structs, in page order."""
    return F.transform(
        rows, lambda r: F.struct(cell_text(r[0]).alias("key"), cell_text(r[1]).alias("value"))
    )


def field(entries: Column, key: str) -> Column:
    """Value of the last entry with ``key`` (exact match), else NULL."""
    matches = F.filter(entries, lambda e: e["key"] == F.lit(key))
    return F.try_element_at(matches, F.lit(-1))["value"]
