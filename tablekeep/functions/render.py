"""Values as the text fields of a dump: the inverse of ``functions.parse``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablekeep.functions.text import COPY_NULL
from tablekeep.spec import ColumnSpec

#: Significant digits that tell any two 32-bit floats apart, and one more for a rounded logarithm.
FLOAT_DIGITS = 10


def escape_text(value: Column) -> Column:
    """Backslashes, tabs, newlines and carriage returns as escapes; all else stays."""
    for plain, escaped in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        value = F.replace(value, F.lit(plain), F.lit(escaped))
    return value


def _positional(digits: Column, places: Column) -> Column:
    """The whole number ``digits`` moved ``places`` to the right of the point, without needless zeros."""
    text = digits.cast("string")
    padded = F.lpad(text, F.greatest(F.char_length(text), places + 1), "0")
    whole = F.substring(padded, F.lit(1), F.char_length(padded) - places)
    part = F.rtrim(F.substring(padded, F.char_length(padded) - places + 1, places), F.lit("0"))
    return F.when(places <= 0, F.concat(text, F.repeat(F.lit("0"), -places))).otherwise(
        F.when(part == "", whole).otherwise(F.concat(whole, F.lit("."), part))
    )


def float_text(value: Column) -> Column:
    """The fewest significant digits that read back as the same 32-bit float.

    Of several such numbers the nearest is taken, and of two equally near ones the
    even one.  There is no exponent; other
    values are NaN, Infinity and -Infinity."""
    exact = F.abs(value.cast("double"))
    power = F.floor(F.log10(exact)).cast("int")

    def candidates(digits: Column) -> Column:
        places = digits - 1 - power
        # The product may be off in its last bit, so the neighbour is tried as well.
        scaled = exact * F.pow(F.lit(10.0), places)
        near = F.rint(scaled).cast("long")
        other = F.when(near > scaled, near - 1).otherwise(near + 1)
        return F.transform(F.array(near, other), lambda n: F.struct(n.alias("digits"), places.alias("places")))

    tried = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(FLOAT_DIGITS)), candidates))
    same = F.filter(tried, lambda t: F.concat_ws("E", t["digits"], -t["places"]).cast("float") == F.abs(value))
    found = F.get(same, F.lit(0))
    sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
    return (
        F.when(F.isnan(value), "NaN")
        .when(exact == float("inf"), F.concat(sign, F.lit("Infinity")))
        .when(exact == 0, F.concat(sign, F.lit("0")))
        .otherwise(F.concat(sign, _positional(found["digits"], found["places"])))
    )


def field_text(column: ColumnSpec) -> Column:
    """The field of one declared column; NULL is ``\\N``."""
    value = F.col(column.name)
    if column.kind in ("text", "char"):
        text = escape_text(value)
    elif column.kind == "real":
        text = F.when(value.isNotNull(), float_text(value.cast("float")))
    elif column.kind == "boolean":
        text = F.when(value, "t").when(~value, "f")
    else:
        text = value.cast(column.spark_type).cast("string")
    return F.coalesce(text, F.lit(COPY_NULL))
