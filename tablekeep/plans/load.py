"""Loading jobs: publish checked table sets, seed from dumps, quarantine, profile.

All-or-nothing publishing uses ``sources.versions``: the tables are staged
under a new version, every declared rule is checked on the *staged files*
(so the capital/city foreign-key cycle needs no load order), and the version
marker is written only when every count is zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.operators import constraints as cons
from tablekeep.operators import stats
from tablekeep.operators.changes import SAVE, valid_changes
from tablekeep.operators.conform import conform_errors, conform_table, conform_types
from tablekeep.operators.schema import with_spec_comments
from tablekeep.plans import dumps
from tablekeep.session import job_folder, materialize, read_table, run_folder
from tablekeep.sources.versions import VersionStore
from tablekeep.spec import WORLD, TableSpec

ROW_KEYS = {"city": ["id"], "country": ["code"], "country_language": ["country_code", "language"]}
REPORT_SCHEMA = "table_name string, rule string, violations bigint, published boolean"


def _rule_counts(tables: dict[str, DataFrame], specs: Sequence[TableSpec], keys: dict[str, list[str]]) -> list[tuple]:
    """(table_name, rule, violations) for every declared rule of ``specs``."""
    parts = []
    for spec in specs:
        for rule, found in cons.violations(tables, spec, keys[spec.name]).items():
            parts.append(
                found.agg(F.count(F.lit(1)).alias("violations")).select(
                    F.lit(spec.name).alias("table_name"), F.lit(rule).alias("rule"), "violations"
                )
            )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return [(r.table_name, r.rule, int(r.violations)) for r in report.collect()]


def _report(spark: SparkSession, counts: list[tuple]) -> tuple[DataFrame, bool]:
    ok = all(v == 0 for _, _, v in counts)
    return spark.createDataFrame([(t, r, v, ok) for t, r, v in counts], REPORT_SCHEMA), ok


def load_atomic_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    specs: Sequence[TableSpec] = tuple(WORLD.values()),
    keys: dict[str, list[str]] = ROW_KEYS,
) -> DataFrame:
    """Stage ``tables`` as one new version, check every declared rule on the
    staged files and publish only if no rule is violated.

    Returns one row per table and rule: (table_name, rule, violations, published).
    The counts are the only data that reach the Spark driver."""
    store = VersionStore(spark, root)
    version = store.next_version()
    staged = store.stage(version, {s.name: with_spec_comments(tables[s.name], s) for s in specs})
    report, ok = _report(spark, _rule_counts(staged, specs, keys))
    if ok:
        store.publish(version, list(staged))
    return report


def load_atomic(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Check the three typed World tables together and publish them as one version."""
    tables = {n: read_table(spark, folder, n) for n in WORLD}
    return load_atomic_tables(spark, tables, root or job_folder(spark, "load_atomic"))


# ---- seeding from dumps -----------------------------------------------------


def seed_from_lines(spark: SparkSession, lines: DataFrame, root: str) -> tuple[DataFrame, bool]:
    """Parse, type and check the dumps, then publish the three tables (with the
    gnp comment) and their profile only if nothing fails.

    Rules per table: 'parse' (copy_load errors), 'type' (conform errors), then
    on the clean rows 'not_null', the CHECKs, 'primary_key' (reported keys)
    and the foreign keys against the clean rows of the parent."""
    parsed = materialize(dumps.parsed_lines(lines), "seed_load", "parsed")
    counts = _parse_type_counts(parsed)
    clean = {
        spec.name: conform_table(parsed, spec, keep=()).where(F.size("errors") == 0).drop("errors")
        for spec in WORLD.values()
    }
    store = VersionStore(spark, root)
    version = store.next_version()
    staged = store.stage(version, {s.name: with_spec_comments(clean[s.name], s) for s in WORLD.values()})
    counts += _rule_counts(staged, tuple(WORLD.values()), ROW_KEYS)
    report, ok = _report(spark, counts)
    if ok:
        profile = analyze(staged)
        store.stage(version, {"_profile": profile})
        store.publish(version, [*staged, "_profile"])
    return report, ok


def _parse_type_counts(parsed: DataFrame) -> list[tuple]:
    """('parse', 'type') counts per World table in one pass over the parsed rows."""
    type_failed = F.lit(False)
    for spec in WORLD.values():
        type_failed = F.when(F.col("table_name") == spec.name, F.size(conform_errors(spec)) > 0).otherwise(type_failed)
    per_table = (
        parsed.where(F.col("table_name").isin(*WORLD))
        .groupBy("table_name")
        .agg(
            F.count_if(F.col("error").isNotNull()).alias("parse"),
            F.count_if(F.col("error").isNull() & type_failed).alias("type"),
        )
        .collect()
    )
    found = {r.table_name: r for r in per_table}
    out = []
    for name in WORLD:
        row = found.get(name)
        out += [(name, "parse", int(row.parse) if row else 0), (name, "type", int(row.type) if row else 0)]
    return out


def seed_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Seed the three tables from the dumps in one all-or-nothing load."""
    report, _ = seed_from_lines(spark, read_table(spark, folder, "dump_lines"), root or job_folder(spark, "seed_load"))
    return report


# ---- profiles -----------------------------------------------------------------


def analyze(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact profile of every column of every table."""
    out = None
    for name, df in tables.items():
        prof = stats.table_stats(df, name)
        out = prof if out is None else out.unionByName(prof)
    return out


def analyze_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Exact profile of every column of the three World tables."""
    return analyze({n: read_table(spark, folder, n) for n in WORLD})


def table_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap profile of city: exact counts, approximate distinct counts and quartiles."""
    return stats.approx_stats(read_table(spark, folder, "city"))


def profile_after_append(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The cheap profile of city together with the states that the change batch saves.

    The summaries of city are stored once.  Only the appended rows are read
    for the new profile, and the merged summaries are stored for the next one."""
    store = VersionStore(spark, root or f"{run_folder(spark, 'profile_after_append')}/profile")
    city = read_table(spark, folder, "city")
    if store.latest_version() is None:
        store.write_version({"sketches": stats.column_sketches(city)})
    saved = valid_changes(read_table(spark, folder, "city_changes"), ops=(SAVE,)).select(*city.columns)
    merged = stats.merge_sketches(store.read("sketches").unionByName(stats.column_sketches(saved)))
    store.write_version({"sketches": merged})
    return stats.sketch_stats(store.read("sketches"))


def column_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """The 101 equal-depth bounds of city.population."""
    return stats.histogram(read_table(spark, folder, "city"), "population")


# ---- quarantining dump rows -----------------------------------------------------

LOAD_KEY = ["file_name", "line_no"]


def candidate_rows(parsed: DataFrame) -> dict[str, DataFrame]:
    """Per table: every parsed dump row with its typed columns and the reasons
    that apply before keys are looked at: 'parse', 'type', 'not_null' and the
    CHECKs, the last two evaluated on the typed row."""
    out = {}
    for spec in WORLD.values():
        rows = parsed.where(F.col("table_name") == spec.name)
        typed = conform_types_all(rows, spec)
        parsed_ok = F.col("error").isNull()
        reasons = [
            F.when(~parsed_ok, F.lit("parse")),
            F.when(parsed_ok & (F.size("errors") > 0), F.lit("type")),
            F.when(parsed_ok & _any_null(spec.not_null), F.lit("not_null")),
        ]
        for chk in spec.checks:
            bad = parsed_ok & F.col(chk.column).isNotNull() & ~F.col(chk.column).isin(*chk.values)
            reasons.append(F.when(bad, F.lit(chk.name)))
        out[spec.name] = typed.withColumn("reasons", F.array_compact(F.array(*reasons)))
    return out


def _any_null(cols: Sequence[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def conform_types_all(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Every row typed to ``spec``; the typed values of rows with a parse error
    are not used."""
    return conform_types(rows, spec, keep=[*LOAD_KEY, "table_name", "error", "line"])


def stored_candidates(parsed: DataFrame) -> dict[str, DataFrame]:
    """The candidate rows of ``parsed``, typed once and read back."""
    return {name: materialize(rows, "quarantine", f"typed_{name}") for name, rows in candidate_rows(parsed).items()}


def quarantine_dump_rows(
    candidates: dict[str, DataFrame], parents: dict[str, DataFrame]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Quarantine bad dump rows until no kept row references a quarantined one.

    ``candidates`` holds the rows of ``candidate_rows``, stored, since they are
    read several times.  Returns (quarantine, kept rows per table).  ``parents``
    holds the typed tables the dump rows add to ('city', 'country').  A row whose
    non-NULL foreign key matches neither the typed parent nor a kept dump row of
    the parent is quarantined too; see ``_orphans``."""
    specs = WORLD
    # primary key: among rows without reasons, keys held more than once.  The other
    # rows, whose keys are often NULL, take no part in the joins.
    clean = {}
    for name, spec in specs.items():
        df = candidates[name].where(F.size("reasons") == 0)
        dup = (
            df.groupBy(*spec.primary_key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select(*spec.primary_key, F.lit(True).alias("_dup"))
        )
        df = df.join(dup, list(spec.primary_key), "left").withColumn(
            "reasons", F.when(F.col("_dup"), F.array(F.lit("primary_key"))).otherwise(F.col("reasons"))
        )
        clean[name] = materialize(df.drop("_dup"), "quarantine", f"rows_{name}")
    # foreign keys, to a fixed point, on a narrow graph of keys and references
    graph = materialize(_key_graph(clean, specs), "quarantine", "graph")
    orphans = _orphans(graph, _parent_keys(parents, specs)).select(*LOAD_KEY, F.lit(True).alias("_orphan"))
    rows = {}
    for name in specs:
        checked = clean[name].join(orphans, LOAD_KEY, "left").withColumn(
            "reasons", F.when(F.col("_orphan"), F.array(F.lit("foreign_key"))).otherwise(F.col("reasons"))
        )
        rows[name] = checked.drop("_orphan").unionByName(candidates[name].where(F.size("reasons") > 0))
    quarantine = None
    for name in specs:
        q = rows[name].where(F.size("reasons") > 0).select(*LOAD_KEY, "table_name", "reasons", "line")
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    kept = {
        name: rows[name].where(F.size("reasons") == 0).select(*specs[name].column_names) for name in specs
    }
    return quarantine, kept


def _orphans(graph: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """The rows of ``graph`` that refer to no parent, or only to rows that are themselves orphans.

    Many rows refer to the same few keys, so the distinct keys are compared with
    the parents, not the rows.  Kept dump keys are unique, so a key is gone as
    soon as its row is.  Each round therefore looks only for rows that refer to
    the keys lost in the round before, and no row is found twice.  The graph itself
    is never rewritten; there are as many rounds as the longest chain of references."""
    reference = ["ref_table", "ref"]
    refs = materialize(graph.where(F.col("ref").isNotNull()).select(*reference).distinct(), "quarantine", "refs")
    in_parent = parent_keys.join(refs, reference, "left_semi").distinct()
    outside = materialize(refs.join(in_parent, reference, "left_anti"), "quarantine", "outside")
    referring = graph.join(outside, reference, "left_semi")
    lost_keys = outside.join(_own_keys(graph), reference, "left_anti")
    found = None
    while True:
        lost = materialize(referring.join(lost_keys, reference, "left_semi"), "quarantine", "lost")
        found = lost if found is None else found.unionByName(lost)
        if lost.isEmpty():
            return found
        lost_keys = _own_keys(lost)


def _own_keys(graph: DataFrame) -> DataFrame:
    """The rows' own keys, named as references to them."""
    return graph.where(F.col("key").isNotNull()).select(F.col("table_name").alias("ref_table"), F.col("key").alias("ref"))


def _key_graph(rows: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """One narrow row per dump row without reasons: its own key (for single-column
    keys) and the table and key it references.  Keys are compared as text within
    a referenced table."""
    parts = []
    for name, spec in specs.items():
        key = spec.primary_key[0] if len(spec.primary_key) == 1 else None
        fk = spec.foreign_keys[0] if spec.foreign_keys else None
        parts.append(
            rows[name].where(F.size("reasons") == 0).select(
                *LOAD_KEY,
                F.lit(name).alias("table_name"),
                (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
                F.lit(fk.parent if fk else None).cast("string").alias("ref_table"),
                (F.col(fk.columns[0]).cast("string") if fk else F.lit(None).cast("string")).alias("ref"),
            )
        )
    graph = parts[0]
    for p in parts[1:]:
        graph = graph.unionByName(p)
    return graph


def _parent_keys(parents: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """(ref_table, ref) for every key of the typed parent tables."""
    out = None
    for spec in specs.values():
        for fk in spec.foreign_keys:
            keys = parents[fk.parent].select(
                F.lit(fk.parent).alias("ref_table"), F.col(fk.parent_columns[0]).cast("string").alias("ref")
            ).where(F.col("ref").isNotNull())
            out = keys if out is None else out.unionByName(keys)
    return out


def publish_quarantine(
    candidates: dict[str, DataFrame],
    parents: dict[str, DataFrame],
    current: dict[str, DataFrame],
    store: VersionStore,
) -> DataFrame:
    """Quarantine the bad ones of the stored ``candidates`` and publish, as one version, the
    quarantine (with the raw lines) and each table with its kept dump rows
    replacing the rows of the same key.  Returns the staged quarantine."""
    quarantine, kept = quarantine_dump_rows(candidates, parents)
    nxt = {}
    for name, spec in WORLD.items():
        key = list(spec.primary_key)
        nxt[name] = current[name].join(kept[name].select(*key), key, "left_anti").unionByName(
            kept[name].select(*current[name].columns)
        )
    version = store.next_version()
    staged = store.stage(version, {**nxt, "quarantine": quarantine})
    store.publish(version, list(staged))
    return staged["quarantine"]


def load_dump_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the dumps into the existing tables, quarantining bad rows with their
    reasons; publishes the quarantine and the new table versions together."""
    parents = {n: read_table(spark, folder, n) for n in ("city", "country")}
    current = {n: read_table(spark, folder, n) for n in WORLD}
    parsed = materialize(dumps.parsed_lines(read_table(spark, folder, "dump_lines")), "load_dump_quarantine", "parsed")
    store = VersionStore(spark, root or job_folder(spark, "load_dump_quarantine"))
    staged = publish_quarantine(stored_candidates(parsed), parents, current, store)
    return staged.select(*LOAD_KEY, "table_name", "reasons")


def load_summary(parsed: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Per dump file and table: data lines, lines with a parse error, and lines
    kept and quarantined by the quarantine load."""
    quarantine, _ = quarantine_dump_rows(stored_candidates(parsed), parents)
    held = quarantine.groupBy("file_name", "table_name").agg(F.count(F.lit(1)).alias("quarantined"))
    lines = parsed.groupBy("file_name", "table_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("error").isNotNull()).alias("parse_errors"),
    )
    return lines.join(held, ["file_name", "table_name"], "left").select(
        "file_name",
        "table_name",
        "data_lines",
        "parse_errors",
        (F.col("data_lines") - F.coalesce("quarantined", F.lit(0))).alias("kept"),
        F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"),
    )


def dump_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One reconciliation row per dump file and World table of a quarantine load."""
    parents = {n: read_table(spark, folder, n) for n in ("city", "country")}
    parsed = materialize(dumps.parsed_lines(read_table(spark, folder, "dump_lines")), "dump_load_summary", "parsed")
    return load_summary(parsed.where(F.col("table_name").isin(*WORLD)), parents)
