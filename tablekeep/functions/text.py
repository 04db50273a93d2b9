"""Text expressions: charset decoding, damage flags and COPY field escapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN1 = "LATIN1"
UTF8 = "UTF8"
REPLACEMENT_CHAR = "\ufffd"

# The text of a NULL field in the COPY text format.
COPY_NULL = "\\N"
# A field whose backslashes all start one of the escapes \\ \t \n \r.
# Possessive quantifiers keep the match linear on long fields.
VALID_ESCAPES = r"^[^\\]*+(?:\\[\\tnr][^\\]*+)*+$"
# Regular expression matching one escaped backslash (two backslash characters).
ESCAPED_BACKSLASH = r"\\\\"


def latin1_text(line: Column) -> Column:
    """Bytes read as LATIN1: each byte becomes the code point of the same value."""
    return F.decode(line, "ISO-8859-1")


def decode_bytes(line: Column, encoding: Column) -> Column:
    """Decode ``line`` in ``encoding``: LATIN1 byte by byte, anything else as UTF-8
    with each maximal invalid subsequence replaced by one U+FFFD."""
    return F.when(encoding == F.lit(LATIN1), latin1_text(line)).otherwise(
        F.make_valid_utf8(line.cast("string"))
    )


def has_high_byte(line: Column) -> Column:
    """The line holds a byte of 0x80 or more."""
    return latin1_text(line).rlike("[\\x{80}-\\x{FF}]")


def is_damaged(text: Column) -> Column:
    """The text holds U+FFFD, whether decoded so or already present."""
    return F.instr(text, REPLACEMENT_CHAR) > 0


def looks_utf8(line: Column, encoding: Column) -> Column:
    """Declared LATIN1 but non-ASCII bytes that form valid UTF-8."""
    return (encoding == F.lit(LATIN1)) & has_high_byte(line) & F.is_valid_utf8(line.cast("string"))


def copy_fields(text: Column) -> Column:
    """Split a COPY data line on every tab, keeping empty fields."""
    return F.split(text, "\t", -1)


def field_escape_ok(field: Column) -> Column:
    """The field is NULL or all its backslashes start a known escape."""
    return ~field.contains("\\") | (field == F.lit(COPY_NULL)) | field.rlike(VALID_ESCAPES)


def unescape_field(field: Column) -> Column:
    """``\\N`` is NULL; otherwise undo the escapes.  A field with any other
    backslash sequence is NULL (``field_escape_ok`` reports it)."""
    pieces = F.split(field, ESCAPED_BACKSLASH, -1)
    plain = F.transform(
        pieces,
        lambda p: F.replace(
            F.replace(F.replace(p, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")),
            F.lit("\\r"),
            F.lit("\r"),
        ),
    )
    return F.when(~field.contains("\\"), field).when(field == F.lit(COPY_NULL), F.lit(None).cast("string")).when(
        field.rlike(VALID_ESCAPES), F.array_join(plain, "\\")
    )
