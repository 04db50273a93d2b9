"""Jobs that combine the three tables: profiles, speakers, history and repaired names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekeep.functions.text import REPLACEMENT_CHAR
from tablekeep.operators import changes as ch
from tablekeep.plans.dumps import conformed, parsed_lines
from tablekeep.session import job_folder, materialize, read_table
from tablekeep.sources.dump_files import content_lines
from tablekeep.sources.versions import VersionStore
from tablekeep.spec import CITY


def country_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every country with its capital, cities, urban population, largest city and official languages.

    Codes match exactly.  Cities are combined per code before they meet the countries."""
    country, city, language = (read_table(spark, folder, n) for n in ("country", "city", "country_language"))
    wanted = country.select(F.col("capital").alias("id")).distinct()
    capitals = city.join(wanted, "id", "left_semi").groupBy(F.col("id").alias("capital")).agg(F.min("name").alias("capital_name"))
    # The smallest negated population is the largest; ties go to the least name.
    ranked = F.struct((-F.col("population").cast("long")).alias("rank"), "name")
    largest = F.min(F.when(F.col("population").isNotNull() & F.col("name").isNotNull(), ranked))["name"]
    cities = city.groupBy(F.col("country_code").alias("code")).agg(
        F.count("*").alias("cities"), F.sum("population").alias("city_population"), largest.alias("largest_city")
    )
    official = language.where("is_official").groupBy(F.col("country_code").alias("code"))
    official = official.agg(F.array_sort(F.collect_set("language")).alias("official_languages"))
    joined = country.select("code", "name", "capital", "population").join(capitals, "capital", "left")
    joined = joined.join(cities, "code", "left").join(official, "code", "left")
    urban = F.coalesce("city_population", F.lit(0))
    return joined.select(
        "code",
        "name",
        "capital_name",
        F.coalesce("cities", F.lit(0)).alias("cities"),
        urban.alias("city_population"),
        F.when(F.col("population") != 0, F.lit(100.0) * urban / F.col("population")).alias("urban_percent"),
        "largest_city",
        F.coalesce("official_languages", F.array().cast("array<string>")).alias("official_languages"),
    )


def region_report(spark: SparkSession, folder: str) -> DataFrame:
    """Regions, continents and the world compared: people, density, economy, life expectancy and city dwellers.

    ``level`` is 'region', 'continent' or 'world'.  A figure uses the country rows
    that have all its inputs; NaN and infinite numbers count as absent."""
    country, city = (read_table(spark, folder, n) for n in ("country", "city"))
    cities = city.groupBy(F.col("country_code").alias("code")).agg(F.sum("population").alias("urban"))
    finite = lambda c: F.when(~F.isnan(c) & (F.abs(c) != float("inf")), F.col(c).cast("double"))
    rows = country.join(cities, "code", "left").select(
        "continent", "region", "population", "gnp", "gnp_old",
        finite("surface_area").alias("area"), finite("life_expectancy").alias("years"), F.coalesce("urban", F.lit(0)).alias("urban"),
    )

    def ratio(above: Column, below: Column) -> Column:
        """The totals of both over the rows that have both; NULL where the divisor is 0."""
        both = above.isNotNull() & below.isNotNull()
        total = lambda c: F.sum(F.when(both, c)).cast("double")
        return F.when(total(below) != 0, total(above) / total(below))

    people = F.col("population")
    level = F.when(F.grouping("continent") == 1, "world").when(F.grouping("region") == 1, "continent").otherwise("region")
    return rows.rollup("continent", "region").agg(
        level.alias("level"),
        F.count("*").alias("countries"),
        F.coalesce(F.sum(people), F.lit(0)).alias("population"),
        ratio(people, F.col("area")).alias("density"),
        F.coalesce(F.sum("gnp"), F.lit(0)).cast("decimal(20,2)").alias("gnp"),
        (100 * ratio(F.col("gnp") - F.col("gnp_old"), F.when(F.col("gnp").isNotNull(), F.col("gnp_old")))).alias("gnp_growth"),
        ratio(people * F.col("years"), F.when(F.col("years").isNotNull(), people)).alias("life_expectancy"),
        (100 * ratio(F.col("urban"), people)).alias("urban_percent"),
    ).select("level", "continent", "region", "countries", "population", "density", "gnp", "gnp_growth", "life_expectancy", "urban_percent")


def language_speakers(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: its countries, those where it is official, and an estimate of its speakers.

    Where a row repeats, the greatest population and percentage count."""
    share = F.col("percentage").cast("double")
    share = F.when(~F.isnan(share) & (F.abs(share) != float("inf")), share)
    spoken = read_table(spark, folder, "country_language").groupBy(F.col("country_code").alias("code"), "language")
    spoken = spoken.agg(F.max(share).alias("share"), F.max("is_official").alias("official"))
    countries = read_table(spark, folder, "country").groupBy("code").agg(F.max("population").alias("population"))
    known = spoken.join(countries.withColumn("known", F.lit(True)), "code", "left")
    return known.groupBy("language").agg(
        F.count("known").alias("countries"),
        F.count_if(F.col("known") & F.col("official")).alias("official_countries"),
        F.coalesce(F.sum(F.col("population") * F.col("share") / 100), F.lit(0.0)).alias("speakers"),
    )


def history(table: DataFrame, applied: DataFrame, key: str, at: str, order: str, op: str = "op") -> DataFrame:
    """Every state of every row of ``table`` with ``valid_from`` and ``valid_to``.

    ``applied`` holds the changes in effect, each once.  The next change of a key
    is looked up within the day, then among the first changes of the key's later
    days, so a key with very many changes is spread over its days."""
    applied = applied.withColumn("day", F.to_date(at))
    days = applied.groupBy(key, "day").agg(F.min(at).alias("first"))
    days = days.withColumn("later", F.lead("first").over(Window.partitionBy(key).orderBy("day"))).drop("first")
    following = F.lead(at).over(Window.partitionBy(key, "day").orderBy(at, order))
    states = applied.withColumn("following", following).join(days, [key, "day"])
    states = states.withColumn("valid_to", F.coalesce("following", "later")).where(F.col(op) == ch.SAVE)
    states = states.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col(at)))
    first = applied.groupBy(key).agg(F.min(at).alias("valid_to"))
    before = table.join(first, key, "left").withColumn("valid_from", F.lit(None).cast("timestamp"))
    columns = [*table.columns, "valid_from", "valid_to"]
    return before.select(columns).unionByName(states.withColumn("valid_from", F.col(at).cast("timestamp")).select(columns))


def city_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each city's states over time, from the change feed; published as the table ``city_history``.

    Deletes of capitals are refused, as when the changes are applied."""
    capitals = read_table(spark, folder, "country").select(F.col("capital").alias("id")).dropna().distinct()
    valid = ch.valid_changes(read_table(spark, folder, "city_changes")).dropDuplicates(["change_id"])
    refused = valid.where(F.col("op") == ch.DELETE).join(capitals, "id", "left_semi").select("change_id")
    applied = materialize(valid.join(refused, "change_id", "left_anti"), "city_history", "applied")
    states = history(read_table(spark, folder, "city").select(CITY.column_names), applied, "id", "changed_at", "change_id")
    store = VersionStore(spark, root or job_folder(spark, "city_history"))
    store.write_version({"city_history": states})
    return store.read("city_history")


def fits_damaged(text: Column, damaged: Column) -> Column:
    """``text`` equals ``damaged`` with each U+FFFD replaced by one other non-ASCII character."""
    quoted = F.replace(damaged, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    pattern = F.replace(quoted, F.lit(REPLACEMENT_CHAR), F.lit("\\E[^\\x00-\\x7F\\x{FFFD}]\\Q"))
    return F.regexp_like(text, F.concat(F.lit("\\A\\Q"), pattern, F.lit("\\E\\z")))


def restore_city_names(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Damaged city names and districts with the spellings that older dump files give the same city.

    A text is restored only if exactly one spelling fits; the restored ``city`` is
    published as a new version."""
    city = read_table(spark, folder, "city").select(CITY.column_names)
    texts = F.explode(F.create_map(F.lit("name"), F.col("name"), F.lit("district"), F.col("district"))).alias("column_name", "text")
    broken = city.select("id", texts).where(F.contains("text", F.lit(REPLACEMENT_CHAR))).distinct().withColumnRenamed("text", "damaged")
    lines = materialize(content_lines(read_table(spark, folder, "dump_files")), "restore_city_names", "lines")
    evidence = conformed(parsed_lines(lines), CITY).select("id", texts).dropna().distinct()
    fitting = broken.join(evidence, ["id", "column_name"]).where(fits_damaged(F.col("text"), F.col("damaged")))
    found = fitting.groupBy("id", "column_name", "damaged").agg(F.array_sort(F.collect_set("text")).alias("candidates"))
    found = broken.join(found, ["id", "column_name", "damaged"], "left")
    found = found.withColumn("candidates", F.coalesce("candidates", F.array().cast("array<string>")))
    found = found.withColumn("restored", F.when(F.size("candidates") == 1, F.col("candidates")[0]))
    found = materialize(found, "restore_city_names", "found")
    state = city
    for column in ("name", "district"):
        fixes = found.where((F.col("column_name") == column) & F.col("restored").isNotNull())
        fixes = fixes.select("id", F.col("damaged").alias(column), "restored")
        state = state.join(fixes, ["id", column], "left").withColumn(column, F.coalesce("restored", column)).drop("restored")
    VersionStore(spark, root or job_folder(spark, "restore_city_names")).write_version({"city": state.select(city.columns)})
    return found
