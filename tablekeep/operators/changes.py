"""Keyed changes: upsert (save), delete by id, delete all, and change batches.

Each operator returns the table's next state as a DataFrame; writing it as a
new version is left to ``sources.versions``.  Per-key winners are chosen with
``max_by`` over an ordering struct, a partial aggregate, so a key that many
changes touch is combined on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAVE = "save"
DELETE = "delete"
OPS = (SAVE, DELETE)


def normalized_op(op: Column) -> Column:
    """The operation with surrounding blanks removed and case ignored."""
    return F.lower(F.trim(op))


def change_reason(op: str = "op", key: str = "id") -> Column:
    """'op' for an unknown or NULL operation, else 'id' for a NULL key, else NULL."""
    norm = normalized_op(F.col(op))
    return F.when(norm.isNull() | ~norm.isin(*OPS), F.lit("op")).when(F.col(key).isNull(), F.lit("id"))


def invalid_changes(changes: DataFrame, change_id: str = "change_id", op: str = "op", key: str = "id") -> DataFrame:
    """The whole rows of changes that cannot be applied, one per change id,
    with ``reason``.  Redelivered copies of a change collapse to one row."""
    return (
        changes.withColumn("reason", change_reason(op, key))
        .where(F.col("reason").isNotNull())
        .dropDuplicates([change_id])
    )


def valid_changes(changes: DataFrame, ops: Sequence[str] = OPS, op: str = "op", key: str = "id") -> DataFrame:
    """Changes with a known operation (normalized into ``op``) and a key."""
    norm = normalized_op(F.col(op))
    return changes.where(norm.isin(*ops) & F.col(key).isNotNull()).withColumn(op, norm)


def winners(changes: DataFrame, key: str, carried: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Per key, the ``carried`` columns of the change greatest by ``order_by``."""
    best = F.max_by(F.struct(*carried), F.struct(*order_by))
    return changes.groupBy(key).agg(best.alias("w")).select(key, *[F.col(f"w.{c}").alias(c) for c in carried])


def upsert(
    df: DataFrame, changes: DataFrame, key: str, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Insert new keys and overwrite known ones with the winning change's
    ``columns``, NULLs included; rows of other keys stay, repeats included.

    Applying the same changes to the result changes nothing."""
    best = winners(changes, key, columns, order_by)
    kept = df.join(best.select(key), key, "left_anti")
    return kept.unionByName(best.select(key, *columns).select(*df.columns))


def delete_by_id(df: DataFrame, ids: DataFrame, key: str, blocked: DataFrame | None = None) -> DataFrame:
    """Remove every row whose key is in ``ids``, except keys in ``blocked``
    (still referenced).  Unknown keys do nothing."""
    removed = ids.select(key).where(F.col(key).isNotNull()).distinct()
    if blocked is not None:
        removed = removed.join(blocked.select(key).distinct(), key, "left_anti")
    return df.join(removed, key, "left_anti")


def last_changes(
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    blocked: DataFrame | None = None,
    op: str = "op",
) -> DataFrame:
    """Per key the change that decides its state: ``key``, ``op`` and ``columns``.

    Changes that cannot be applied do not count, nor do deletes of keys in ``blocked``."""
    applied = valid_changes(changes, op=op, key=key)
    if blocked is not None:
        flags = blocked.select(key).distinct().withColumn("_blocked", F.lit(True))
        refused = (F.col(op) == DELETE) & F.coalesce(F.col("_blocked"), F.lit(False))
        applied = applied.join(flags, key, "left").where(~refused).drop("_blocked")
    return winners(applied, key, [op, *columns], order_by)


def apply_changes(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    blocked: DataFrame | None = None,
    op: str = "op",
) -> DataFrame:
    """Apply valid saves and deletes per key in ``order_by`` order.

    The last applied change decides a key's state: a save leaves one row with
    its values, a delete none.  Deletes of keys in ``blocked`` are refused and
    skipped.  Keys with no applied change keep all their rows."""
    best = last_changes(changes, key, columns, order_by, blocked, op)
    kept = df.join(best.select(key), key, "left_anti")
    saved = best.where(F.col(op) == SAVE).select(*df.columns)
    return kept.unionByName(saved)


def net_changes(df: DataFrame, last: DataFrame, key: str, columns: Sequence[str], op: str = "op") -> DataFrame:
    """What the deciding changes ``last`` (see ``last_changes``) make of ``df``, one row per key that differs afterwards.

    ``action`` is 'insert', 'delete' or 'update'.  ``changed`` names the columns
    in which an earlier row differs from the new one; it is empty for inserts,
    deletes, and updates that only remove surplus rows.  ``columns`` are those of
    the new row, NULL for a delete."""
    old = df.select(F.col(key), F.lit(True).alias("_held"), *[F.col(c).alias(f"_old_{c}") for c in columns])
    differs = [F.max(F.coalesce("_held", F.lit(False)) & ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))).alias(f"_new_{c}") for c in columns]
    pairs = last.join(old, key, "left").groupBy(key, op, *columns).agg(F.count("_held").alias("_rows"), *differs)
    saved, held = F.col(op) == SAVE, F.col("_rows") > 0
    names = F.array_compact(F.array(*[F.when(F.col(f"_new_{c}"), c) for c in columns]))
    action = F.when(saved & ~held, "insert").when(~saved & held, "delete").when(saved & ((F.col("_rows") > 1) | (F.size(names) > 0)), "update")
    found = pairs.select(key, action.alias("action"), names.alias("changed"), *[F.when(saved, F.col(c)).alias(c) for c in columns])
    changed = F.when(F.col("action") == "update", F.col("changed")).otherwise(F.array().cast("array<string>"))
    return found.where(F.col("action").isNotNull()).withColumn("changed", changed)


def refused_deletes(
    changes: DataFrame, references: DataFrame, key: str, op: str = "op"
) -> DataFrame:
    """Valid deletes whose key is still referenced: the change rows joined to
    the referencing rows of ``references`` (which holds ``key``).  Repeated
    changes and repeated references count once."""
    deletes = valid_changes(changes, ops=(DELETE,), op=op, key=key)
    return deletes.distinct().join(references.distinct(), key, "inner")


def change_outcomes(
    changes: DataFrame,
    key: str,
    order_by: Sequence[str],
    blocked: DataFrame | None = None,
    change_id: str = "change_id",
    op: str = "op",
) -> DataFrame:
    """Every change of the batch, once per change id, with its ``outcome``:
    'invalid' (unknown operation or no key), 'refused' (a delete of a key in
    ``blocked``), 'applied' (the last applicable change of its key, which
    decides its state) or 'superseded' (a later change of the key wins).

    The last change per key is a partial aggregate; joining it back by change
    id needs no window over a key's changes, so a hot key stays spread."""
    once = changes.dropDuplicates([change_id]).withColumn("_reason", change_reason(op, key))
    norm = normalized_op(F.col(op))
    if blocked is not None:
        flags = blocked.select(key).distinct().withColumn("_blocked", F.lit(True))
        once = once.join(flags, key, "left")
    else:
        once = once.withColumn("_blocked", F.lit(None).cast("boolean"))
    early = F.when(F.col("_reason").isNotNull(), F.lit("invalid")).when(
        (norm == DELETE) & F.coalesce(F.col("_blocked"), F.lit(False)), F.lit("refused")
    )
    flagged = once.withColumn("_early", early)
    last = (
        flagged.where(F.col("_early").isNull())
        .groupBy(key)
        .agg(F.max_by(F.col(change_id), F.struct(*order_by)).alias("_last"))
        .select(F.col("_last").alias(change_id), F.lit(True).alias("_applied"))
    )
    outcome = F.coalesce(
        F.col("_early"), F.when(F.col("_applied"), F.lit("applied")).otherwise(F.lit("superseded"))
    )
    return flagged.join(last, change_id, "left").select(change_id, key, outcome.alias("outcome"))


def delete_all(df: DataFrame) -> DataFrame:
    """The table emptied, keeping its columns and types."""
    return df.where(F.lit(False))
