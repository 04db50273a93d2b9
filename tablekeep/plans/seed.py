"""Writing the tables back as the seed script that a database starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.session import read_table, run_folder
from tablekeep.sources import dump, seed_script
from tablekeep.spec import WORLD


def export_seed_script(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write city, country and country_language as a seed script and return its data lines.

    The lines are read back from the written script, each with the table whose
    section holds it."""
    path = path or f"{run_folder(spark, 'export_seed_script')}/script"
    seed_script.write_seed_script(spark, {name: read_table(spark, folder, name) for name in WORLD}, tuple(WORLD.values()), path)
    found = dump.dump_split(seed_script.read_seed_script(spark, path))
    return found.select("table_name", F.col("line").cast("string").alias("line"))
