"""JSON payload expressions built on Spark's VARIANT type.

The elements of an array and their fields are inspected with
``schema_of_variant``, so that a JSON string, an integer, a fraction and
``null`` stay distinguishable.  All of
this runs in the JVM, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Texts up to this length fit into one VARIANT, whatever they hold.
LONG_BODY = 16_000_000


def json_kind(variant: str) -> Column:
    """'OBJECT', 'ARRAY', 'STRING', 'BIGINT', 'DECIMAL', 'DOUBLE', 'BOOLEAN' or
    'VOID' (JSON null) for a VARIANT column; NULL for SQL NULL."""
    return F.regexp_extract(F.expr(f"schema_of_variant({variant})"), r"^([A-Z]+)", 1)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session read JSON objects that repeat a key: the last value counts.

    Such objects are valid JSON, but VARIANT parsing rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _inside(body: str, before: str, after: str) -> str:
    return f"try_parse_json(concat('{before}', {body}, '{after}'))"


def is_valid(body: str) -> Column:
    """Whether the text is one valid JSON value and nothing else.

    The parser stops after the first value and ignores the rest.  Text that
    continues an object or closes it breaks an array, and the other way round,
    so only a whole value parses inside both."""
    return F.expr(f"{_inside(body, '{"a":', '}')} IS NOT NULL AND {_inside(body, '[', ']')} IS NOT NULL")


def as_array(body: str) -> Column:
    """The elements of a valid JSON array given as text, NULL when it is anything else.

    Beyond ``LONG_BODY`` characters the text may not fit into one VARIANT.  Its
    elements then become VARIANTs one by one, and text after the array is not
    noticed."""
    elements = F.expr(f"try_variant_get({_inside(body, '{"a":', '}')}, '$.a', 'array<variant>')")
    one_by_one = F.expr(f"from_json({body}, 'array<variant>')")
    long = F.char_length(F.expr(body)) > LONG_BODY
    return F.when(long, one_by_one).when(is_valid(body), elements)


def field_kind(obj: str, name: str) -> Column:
    """Kind of field ``name`` in a JSON object; NULL when the field is missing."""
    return F.regexp_extract(
        F.expr(f"schema_of_variant(variant_get({obj}, '$.{name}'))"), r"^([A-Z]+)", 1
    )


def string_field(obj: str, name: str) -> tuple[Column, Column]:
    """(value, wrong_type) for a field that must be a JSON string."""
    kind = field_kind(obj, name)
    value = F.when(kind == "STRING", F.expr(f"variant_get({obj}, '$.{name}', 'string')"))
    wrong = kind.isNotNull() & (kind != "") & ~kind.isin("STRING", "VOID")
    return value, wrong


def integer_field(obj: str, name: str) -> tuple[Column, Column]:
    """(value, wrong_type) for a field that must be a JSON integer within 64 bits.

    A number with a fraction or an exponent, or one beyond 64 bits, parses to a
    decimal or double kind and so counts as the wrong type."""
    kind = field_kind(obj, name)
    value = F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.expr(f"variant_get({obj}, '$.{name}', 'bigint')"))
    wrong = kind.isNotNull() & (kind != "") & ~kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "VOID")
    return value, wrong
