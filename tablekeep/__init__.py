"""tablekeep: load, check and maintain keyed relational tables on Spark.

The package reads typed tables from multi-table text dumps, JDBC sources and
JSON payloads, enforces declared constraints (NOT NULL, CHECK, primary and
foreign keys) before publishing several tables together, applies keyed
changes (upsert and delete), and profiles and exports the result.  Every
operator is a function from DataFrames to DataFrames built from Spark's
built-in column expressions, so Catalyst plans and distributes the work.

Layout:

* ``spec``        table specifications (columns, types, widths, constraints)
* ``functions``   column expressions: text decoding, typed parsing, cards, JSON
* ``sources``     dump routing and parsing, JSON in and out, JDBC, versions
* ``operators``   reads, constraint checks, conforming, keyed changes, stats
* ``plans``       end-to-end jobs over the World tables
* ``streaming``   Structured Streaming versions of the jobs
"""

from tablekeep.spec import CITY, COUNTRY, COUNTRY_LANGUAGE, WORLD, ColumnSpec, TableSpec

__all__ = ["CITY", "COUNTRY", "COUNTRY_LANGUAGE", "WORLD", "ColumnSpec", "TableSpec"]
