"""Jobs over the World tables: repository reads, checks, changes and exports.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  Jobs whose result is a table's
next state also write it as a new version under the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekeep.operators import changes as ch
from tablekeep.operators import constraints as cons
from tablekeep.operators import reads
from tablekeep.operators.schema import column_comment as attach_comment
from tablekeep.operators.schema import column_comments, evolve_schema
from tablekeep.session import job_folder, materialize, read_table, run_folder
from tablekeep.sources import api
from tablekeep.sources import json_lines as jl
from tablekeep.sources.keyed_files import KeyedFiles
from tablekeep.sources.versions import VersionStore
from tablekeep.spec import CITY, CONTINENTS, COUNTRY, COUNTRY_LANGUAGE, GNP_COMMENT

CITY_COLUMNS = CITY.column_names
CHANGE_ORDER = ["changed_at", "change_id"]
SAVED_COLUMNS = ["name", "country_code", "district", "population"]
ENTITY = list(COUNTRY.entity)
SHORT_ENTITY = ["code", "name", "continent", "population"]
WIDE = {"population": T.LongType()}


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _capitals(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL country capitals as city ids, with the referencing country code
    in ``referenced_by``."""
    country = _t(spark, folder, "country")
    return country.where(F.col("capital").isNotNull()).select(
        F.col("capital").alias("id"), F.col("code").alias("referenced_by")
    )


# ---- repository reads -------------------------------------------------------


def find_all(spark: SparkSession, folder: str) -> DataFrame:
    """findAll: every country as the five-field API entity, population as bigint."""
    return reads.find_all(_t(spark, folder, "country"), ENTITY, WIDE)


def find_all_short(spark: SparkSession, folder: str) -> DataFrame:
    """The command-line entity: code, name, continent and population only."""
    return reads.find_all(_t(spark, folder, "country"), SHORT_ENTITY, WIDE)


def most_populous_code(spark: SparkSession, folder: str):
    """The code of the most populous country (ties: smallest code)."""
    row = (
        _t(spark, folder, "country")
        .where(F.col("population").isNotNull())
        .orderBy(F.col("population").desc(), F.col("code").asc())
        .select("code")
        .first()
    )
    return None if row is None else row.code


def find_by_id(spark: SparkSession, folder: str, code: str | None = None) -> DataFrame:
    """findById on country, by default for the most populous country's code."""
    code = most_populous_code(spark, folder) if code is None else code
    return reads.find_by_id(find_all(spark, folder), "code", code)


def find_city_by_id(spark: SparkSession, folder: str, city_id: int = 1) -> DataFrame:
    """findById on city: every row with the id (pushed down to the scan)."""
    return reads.find_by_id(_t(spark, folder, "city"), "id", int(city_id))


def find_all_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """findAllById on city for every id the change batch names."""
    return reads.find_all_by_id(_t(spark, folder, "city"), _t(spark, folder, "city_changes"), "id")


def exists_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """existsById on city for every distinct id the change batch names."""
    return reads.exists_by_id(_t(spark, folder, "city"), _t(spark, folder, "city_changes"), "id")


def count_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The repository's count on city: one row, every row counted."""
    return reads.count_rows(_t(spark, folder, "city"))


def count_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The command-line program: (n, '<n> pays')."""
    return reads.count_rows(_t(spark, folder, "country"), label=True)


def card_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The client card of every country row."""
    return reads.card_fields(find_all(spark, folder), ["code"])


# ---- exports ----------------------------------------------------------------


def json_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export city as JSON lines (null fields kept); returns (id, json) read back."""
    out = out or run_folder(spark, "json_sink")
    jl.write_json_lines(_t(spark, folder, "city"), out, CITY_COLUMNS)
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("json"))


def country_listing_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The listing API: every country as the five-field JSON entity, written as
    a folder of JSON lines; returns (code, json) read back."""
    out = out or run_folder(spark, "country_listing_json")
    jl.write_json_lines(find_all(spark, folder), out, ENTITY)
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$.code").alias("code"), F.col("value").alias("json"))


# ---- constraint checks ------------------------------------------------------


def check_not_null_city(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in the NOT NULL columns of city, one row per row and column."""
    return cons.check_not_null(_t(spark, folder, "city"), CITY.not_null, ["id"])


def check_not_null_country(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in the NOT NULL columns of country; nullable columns are never reported."""
    return cons.check_not_null(_t(spark, folder, "country"), COUNTRY.not_null, ["code"])


def check_not_null_language(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in the columns of country_language, all declared NOT NULL."""
    return cons.check_not_null(
        _t(spark, folder, "country_language"), COUNTRY_LANGUAGE.not_null, ["country_code", "language"]
    )


def check_continent_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Country rows whose continent is not exactly one of the seven declared values."""
    return cons.check_domain(
        _t(spark, folder, "country"), cons.domain_predicate("continent", CONTINENTS), ["code", "continent"]
    )


def check_pk_city(spark: SparkSession, folder: str) -> DataFrame:
    """City ids held by more than one row, and the NULL ids, with their row counts."""
    return cons.check_primary_key(_t(spark, folder, "city"), CITY.primary_key)


def check_pk_country(spark: SparkSession, folder: str) -> DataFrame:
    """Country codes held by more than one row, and the NULL codes, with their row counts."""
    return cons.check_primary_key(_t(spark, folder, "country"), COUNTRY.primary_key)


def check_pk_language(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (country_code, language) pairs and pairs with a NULL part, with row counts."""
    return cons.check_primary_key(_t(spark, folder, "country_language"), COUNTRY_LANGUAGE.primary_key)


def check_fk_city_country(spark: SparkSession, folder: str) -> DataFrame:
    """City rows whose non-NULL country_code names no country."""
    return cons.check_foreign_key(
        _t(spark, folder, "city"), ["country_code"], _t(spark, folder, "country"), ["code"],
        keys=["id", "country_code"],
    )


def check_fk_country_capital(spark: SparkSession, folder: str) -> DataFrame:
    """Countries whose non-NULL capital names no city."""
    return cons.check_foreign_key(
        _t(spark, folder, "country"), ["capital"], _t(spark, folder, "city"), ["id"], keys=["code", "capital"]
    )


def check_fk_language_country(spark: SparkSession, folder: str) -> DataFrame:
    """Language rows whose non-NULL country_code names no country."""
    return cons.check_foreign_key(
        _t(spark, folder, "country_language"), ["country_code"], _t(spark, folder, "country"), ["code"],
        keys=["country_code", "language"],
    )


def fk_city_orphan_codes(spark: SparkSession, folder: str) -> DataFrame:
    """City rows that break the country foreign key, counted per missing code."""
    return cons.orphan_key_counts(_t(spark, folder, "city"), ["country_code"], _t(spark, folder, "country"), ["code"])


# ---- keyed changes ----------------------------------------------------------


def _write_state(spark: SparkSession, job: str, tables: dict[str, DataFrame], root: str | None) -> VersionStore:
    store = VersionStore(spark, root or job_folder(spark, job))
    store.write_version(tables)
    return store


def upsert_cities(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """save / saveAll: apply the batch's valid saves to city (latest per id by
    (changed_at, change_id) wins, NULLs included) and publish the next state."""
    saves = ch.valid_changes(_t(spark, folder, "city_changes"), ops=(ch.SAVE,))
    state = ch.upsert(_t(spark, folder, "city"), saves, "id", SAVED_COLUMNS, CHANGE_ORDER)
    return _write_state(spark, "upsert_cities", {"city": state}, root).read("city")


def delete_cities(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """deleteById / deleteAll(ids): remove the batch's deleted ids unless a
    country references the city as its capital; publishes the next state and
    the blocked ids with the referencing country code."""
    deletes = ch.valid_changes(_t(spark, folder, "city_changes"), ops=(ch.DELETE,))
    capitals = _capitals(spark, folder)
    state = ch.delete_by_id(_t(spark, folder, "city"), deletes, "id", blocked=capitals)
    blocked = deletes.select("id").distinct().join(capitals, "id", "inner")
    store = _write_state(spark, "delete_cities", {"city": state, "blocked_deletes": blocked}, root)
    return store.read("city")


def delete_all(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """deleteAll on each table alone: refused while another table references its
    rows.  Emptied tables are published with their schema; returns per table
    (table_name, blocked, remaining)."""
    city, country, lang = (_t(spark, folder, n) for n in ("city", "country", "country_language"))
    referenced = {
        "city": [(country, "capital", city, "id")],
        "country": [(city, "country_code", country, "code"), (lang, "country_code", country, "code")],
        "country_language": [],
    }
    tables = {"city": city, "country": country, "country_language": lang}
    reports = []
    for name, refs in referenced.items():
        hits = None
        for child, ccol, parent, pcol in refs:
            # Only the child's distinct keys are moved; the parent's rows stay where they are read.
            keys = parent.select(F.col(pcol).alias("k")).join(reads.key_set(child, ccol, "k"), "k", "left_semi")
            hits = keys if hits is None else hits.unionByName(keys)
        rows = tables[name].agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
        if hits is None:
            blocked = rows.withColumn("blocked", F.lit(False))
        else:
            flag = hits.agg((F.count(F.lit(1)) > 0).alias("blocked")).withColumn("table_name", F.lit(name))
            blocked = rows.join(flag, "table_name")
        reports.append(
            blocked.select(
                "table_name",
                "blocked",
                F.when(F.col("blocked"), F.col("rows")).otherwise(F.lit(0)).cast("long").alias("remaining"),
            )
        )
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    report = report.persist()
    emptied = [r.table_name for r in report.where(~F.col("blocked")).select("table_name").collect()]
    _write_state(spark, "delete_all", {n: ch.delete_all(tables[n]) for n in emptied}, root)
    return report


def quarantine_changes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Changes that cannot be applied, one per change id, with the reason; the
    whole rows are written to a quarantine table."""
    invalid = ch.invalid_changes(_t(spark, folder, "city_changes"))
    store = _write_state(spark, "quarantine_changes", {"quarantine": invalid}, root)
    return store.read("quarantine").select("change_id", "reason")


def apply_city_changes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply the batch's saves and deletes to city in (changed_at, change_id)
    order; deletes of capitals are refused.  Publishes the next state, the
    quarantined changes and the refused deletes."""
    changes = _t(spark, folder, "city_changes")
    capitals = _capitals(spark, folder)
    state = ch.apply_changes(_t(spark, folder, "city"), changes, "id", SAVED_COLUMNS, CHANGE_ORDER, blocked=capitals)
    refused = ch.refused_deletes(changes, capitals, "id").select("change_id", "id", "referenced_by")
    store = _write_state(
        spark,
        "apply_city_changes",
        {"city": state, "quarantine": ch.invalid_changes(changes), "refused_deletes": refused},
        root,
    )
    return store.read("city")


def city_delta(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The net changes that the change batch makes to city: one row per id whose rows differ afterwards.

    They are published as a table, from which copies of city catch up (see ``merge_city_changes``)."""
    last = ch.last_changes(_t(spark, folder, "city_changes"), "id", SAVED_COLUMNS, CHANGE_ORDER, _capitals(spark, folder))
    delta = ch.net_changes(_t(spark, folder, "city"), last, "id", SAVED_COLUMNS)
    return _write_state(spark, "city_delta", {"delta": delta}, root).read("delta")


def merge_city_changes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The state of ``apply_city_changes``, reached from the net changes alone and by rewriting only the files they touch.

    The city table is first written by ranges of its id, as a store that takes
    many small batches keeps it."""
    root = root or run_folder(spark, "merge_city_changes")
    cities = KeyedFiles(spark, f"{root}/city", "id")
    cities.replace(_t(spark, folder, "city"))
    delta = city_delta(spark, folder, f"{root}/delta")
    removed = F.col("action") == "delete"
    cities.merge(delta.where(~removed).select(*CITY_COLUMNS), delta.where(removed))
    return cities.read()


def refused_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid deletes of the change batch that are refused because a country
    names the city as its capital: change_id, id and the referencing code."""
    capitals = _capitals(spark, folder)
    return ch.refused_deletes(_t(spark, folder, "city_changes"), capitals, "id").select(
        "change_id", "id", "referenced_by"
    )


def change_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of the batch with its outcome: applied, superseded,
    refused (a delete of a capital) or invalid."""
    capitals = _capitals(spark, folder)
    return ch.change_outcomes(_t(spark, folder, "city_changes"), "id", CHANGE_ORDER, blocked=capitals)


# ---- API payloads -----------------------------------------------------------


def json_source(spark: SparkSession, folder: str) -> DataFrame:
    """Country records out of the API responses."""
    return api.json_source(_t(spark, folder, "api_responses"))


def api_skipped_responses(spark: SparkSession, folder: str) -> DataFrame:
    """How many responses were skipped as non-200 or unreadable, per problem."""
    return api.skipped_responses(_t(spark, folder, "api_responses"))


def api_bad_responses(spark: SparkSession, folder: str) -> DataFrame:
    """API responses that yield no readable records, with the problem."""
    return api.response_problems(_t(spark, folder, "api_responses"))


def api_latest_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country code seen in the API, the most recently received record."""
    latest = api.latest_records(json_source(spark, folder))
    return latest.select("code", "code2", "name", "continent", "population", "received_at", "response_id")


def api_vs_table_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Codes on one side only, and entity fields where the API's latest record
    differs from at least one country row with that code."""
    fields = ["code2", "name", "continent", "population"]
    a = api_latest_country(spark, folder).select("code", *[F.col(c).alias(f"a_{c}") for c in fields])
    t = find_all(spark, folder).select("code", *[F.col(c).alias(f"t_{c}") for c in fields])
    joined = t.withColumn("_t", F.lit(True)).join(a.withColumn("_a", F.lit(True)), "code", "full_outer")
    per_code = joined.groupBy("code").agg(
        F.bool_or(F.coalesce("_a", F.lit(False))).alias("in_api"),
        F.bool_or(F.coalesce("_t", F.lit(False))).alias("in_table"),
        *[
            F.bool_or(F.col("_a") & F.col("_t") & ~F.col(f"t_{c}").eqNullSafe(F.col(f"a_{c}"))).alias(f"d_{c}")
            for c in fields
        ],
    )
    both = F.col("in_api") & F.col("in_table")
    differs = F.when(
        both, F.array_compact(F.array(*[F.when(F.col(f"d_{c}"), F.lit(c)) for c in fields]))
    ).otherwise(F.array().cast("array<string>"))
    return (
        per_code.select("code", "in_api", "in_table", differs.alias("differs"))
        .where(~both | (F.size("differs") > 0))
    )


def check_api_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that break the country table's declared rules, with the problems."""
    r = json_source(spark, folder)
    not_null = F.lit(False)
    for c in api.RECORD_FIELDS:
        not_null = not_null | F.col(c).isNull()
    width = (F.char_length(F.rtrim("code")) > 3) | (F.char_length(F.rtrim("code2")) > 2)
    continent = F.col("continent").isNotNull() & ~F.col("continent").isin(*CONTINENTS)
    problems = F.array_compact(
        F.array(
            F.when(F.size("type_errors") > 0, F.lit("type")),
            F.when(not_null, F.lit("not_null")),
            F.when(F.coalesce(width, F.lit(False)), F.lit("width")),
            F.when(continent, F.lit("check_continent")),
        )
    )
    return r.select("response_id", "pos", problems.alias("problems")).where(F.size("problems") > 0)


def country_cards_page(spark: SparkSession, folder: str) -> DataFrame:
    """The client page: card fields for every record received from the API."""
    return reads.card_fields(json_source(spark, folder), ["response_id", "pos"])


def evolve_api_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The API records brought up to the full country schema."""
    return evolve_schema(json_source(spark, folder), COUNTRY)


def save_api_records(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Save the latest API record per code into country, touching only the
    entity's columns; publishes the next state and the NOT NULL violations."""
    latest = materialize(api.latest_records(json_source(spark, folder)).select(*ENTITY), "save_api_records", "latest")
    country = _t(spark, folder, "country").withColumn("population", F.col("population").cast("long"))
    others = [c for c in COUNTRY.column_names if c not in ENTITY]
    updated = (
        country.select("code", *others)
        .join(latest.withColumn("_rec", F.lit(True)), "code", "inner")
        .drop("_rec")
    )
    untouched = country.join(latest.select("code"), "code", "left_anti")
    added = latest.join(country.select("code").distinct(), "code", "left_anti")
    state = (
        untouched.unionByName(updated.select(*COUNTRY.column_names))
        .unionByName(evolve_schema(added, COUNTRY).select(*COUNTRY.column_names).withColumn(
            "population", F.col("population").cast("long")))
    ).select(*COUNTRY.column_names)
    store = VersionStore(spark, root or job_folder(spark, "save_api_records"))
    version = store.next_version()
    staged = store.stage(version, {"country": state})["country"]
    store.stage(version, {"not_null": cons.check_not_null(staged, COUNTRY.not_null, ["code"])})
    store.publish(version, ["country", "not_null"])
    return store.read("country")


def column_comment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Attach the declared description to country.gnp, write the table and
    list each column's comment as read back."""
    out = out or run_folder(spark, "column_comment")
    attach_comment(_t(spark, folder, "country"), "gnp", GNP_COMMENT).write.mode("errorifexists").parquet(out)
    return column_comments(spark, spark.read.parquet(out))
