"""String expressions: white-space and quote trimming, CSV fields, show keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode counts as white space.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.trim(col, F.lit(_SPACE))


def strip_quotes(col: Column) -> Column:
    """Remove every leading and trailing double-quote character."""
    return F.trim(col, F.lit('"'))


def trim_cell(content: Column) -> Column:
    """White space first, then surrounding quotes.

    A field with no characters (quoted or not) is null; a field of only white
    space becomes the empty string.
    """
    return F.when(content != "", strip_quotes(strip_space(content)))


def is_blank(col: Column) -> Column:
    return strip_space(col) == ""


def _field_pattern(delim: str) -> str:
    # A field starts at the line start or just after a delimiter.  It is either
    # a quoted run (doubled quotes inside) or everything up to the next delimiter.
    d = "\\" + delim if delim in ".|" else delim
    return f'(?<=^|{d})("[^"]*+(?:""[^"]*+)*+"|[^{d}]*+)'


def csv_fields(line: Column, delimiter: Column) -> Column:
    """Split a CSV line into raw fields, honouring quotes.

    A line with n delimiters outside quotes gives n + 1 fields; quoted fields
    keep their enclosing quotes here (see ``unquote_field``).
    """
    return F.when(
        delimiter == ";", F.regexp_extract_all(line, F.lit(_field_pattern(";")), 1)
    ).otherwise(F.regexp_extract_all(line, F.lit(_field_pattern(",")), 1))


def unquote_field(f: Column) -> Column:
    """Content of a CSV field: enclosing quotes removed, doubled quotes halved."""
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)


def csv_value(field: Column) -> Column:
    """Trimmed cell value of a raw CSV field (null for an empty cell)."""
    return trim_cell(unquote_field(field))


def normalize_key_text(col: Column) -> Column:
    """Trim, lower-case and collapse each run of white space to one space."""
    return F.regexp_replace(F.lower(strip_space(col)), r"(?U)\s+", " ")


def show_key(col: Column) -> Column:
    """Lower-case hex SHA-256 of the normalised value; null for null input."""
    return F.sha2(normalize_key_text(col), 256)


def is_filled(col: Column) -> Column:
    """Non-null and non-empty after trimming white space."""
    return col.isNotNull() & (strip_space(col) != "")
