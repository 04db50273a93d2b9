"""Card fields shown for a country by the client page.

A NULL value prints as nothing, as a template would render it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The flag image URL is this prefix, the two-letter code and this suffix.
FLAG_URL_PREFIX = "http://www.countryflags.io/"
FLAG_URL_SUFFIX = "/flat/64.png"
# Unit printed after the population ("habitants").
POPULATION_UNIT = " habs"
# Unit printed after the number of countries ("countries").
COUNT_UNIT = " pays"


def flag_url(code2: Column) -> Column:
    """The flag image URL for a two-letter code (never fetched)."""
    return F.concat_ws("", F.lit(FLAG_URL_PREFIX), code2, F.lit(FLAG_URL_SUFFIX))


def population_label(population: Column) -> Column:
    """The population in plain digits followed by ' habs'."""
    return F.concat_ws("", population.cast("bigint").cast("string"), F.lit(POPULATION_UNIT))


def card_columns(code2: Column, name: Column, continent: Column, population: Column) -> list[Column]:
    """flag_url, title, subtitle and label columns."""
    return [
        flag_url(code2).alias("flag_url"),
        F.coalesce(name, F.lit("")).alias("title"),
        F.coalesce(continent, F.lit("")).alias("subtitle"),
        population_label(population).alias("label"),
    ]


def count_label(n: Column) -> Column:
    """A count followed by ' pays'."""
    return F.concat_ws("", n.cast("string"), F.lit(COUNT_UNIT))
