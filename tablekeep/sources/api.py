"""Country records out of stored API responses.

Each response row holds a status and a body that should be a JSON array of
objects whose fields ``code``, ``code2``, ``name``, ``continent`` (strings) and
``population`` (integer) may each be missing, null or of the wrong type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.functions import payload

STRING_FIELDS = ("code", "code2", "name", "continent")
INTEGER_FIELDS = ("population",)
RECORD_FIELDS = STRING_FIELDS + INTEGER_FIELDS
OK_STATUS = 200


def response_problems(responses: DataFrame) -> DataFrame:
    """One row per response that yields no readable records, with ``problem``:
    'status' (not 200), 'no_body', 'malformed' (not valid JSON) or 'not_array'.
    A valid array, even an empty one, is not a problem."""
    payload.accept_repeated_keys(responses.sparkSession)
    body = F.col("body")
    problem = (
        F.when(F.col("status") != OK_STATUS, F.lit("status"))
        .when(body.isNull(), F.lit("no_body"))
        .when(payload.as_array("body").isNotNull(), None)
        .when(~payload.is_valid("body"), F.lit("malformed"))
        .otherwise(F.lit("not_array"))
    )
    return (
        responses.select("response_id", "received_at", "status", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def json_source(responses: DataFrame) -> DataFrame:
    """One row per object element of each readable body.

    Columns: response_id, received_at, pos (0-based), the five record fields and
    ``type_errors`` naming, in field order, the fields present with the wrong
    JSON type (those are NULL).  Unknown fields are ignored, and of a repeated
    field the last value counts."""
    payload.accept_repeated_keys(responses.sparkSession)
    readable = responses.where((F.col("status") == OK_STATUS) & F.col("body").isNotNull())
    elements = readable.select(
        "response_id",
        "received_at",
        F.posexplode(payload.as_array("body")).alias("pos", "elem"),
    ).where(payload.json_kind("elem") == "OBJECT")
    values, errors = [], []
    for name in STRING_FIELDS:
        value, wrong = payload.string_field("elem", name)
        values.append(value.alias(name))
        errors.append(F.when(wrong, F.lit(name)))
    for name in INTEGER_FIELDS:
        value, wrong = payload.integer_field("elem", name)
        values.append(value.alias(name))
        errors.append(F.when(wrong, F.lit(name)))
    return elements.select(
        "response_id",
        "received_at",
        F.col("pos").cast("int").alias("pos"),
        *values,
        F.array_compact(F.array(*errors)).alias("type_errors"),
    )


def skipped_responses(responses: DataFrame) -> DataFrame:
    """How many responses ``json_source`` skipped, per problem."""
    return response_problems(responses).groupBy("problem").agg(F.count(F.lit(1)).alias("responses"))


def latest_records(records: DataFrame, keep: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """Per non-NULL code, the record with the greatest (received_at, response_id, pos).

    Fields are taken from that record as they are, NULLs included.  The
    per-code maximum is a partial aggregate, so a code present in most
    responses is combined on the map side before the shuffle."""
    order = F.struct("received_at", "response_id", "pos")
    carried = [c for c in keep if c != "code"] + ["received_at", "response_id", "pos"]
    winner = F.max_by(F.struct(*carried), order)
    return (
        records.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(winner.alias("w"))
        .select("code", *[F.col(f"w.{c}").alias(c) for c in carried])
    )
