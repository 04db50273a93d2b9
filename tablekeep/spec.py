"""Table specifications: columns, declared types, widths, comments, constraints.

A ``TableSpec`` is written in Python rather than parsed from DDL.  The three
World tables ship as specs; any other table can be described the same way and
every operator accepts it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    """One declared column.

    ``kind`` is the declared SQL type family used when text is conformed:
    ``text``, ``char``, ``smallint``, ``integer``, ``bigint``, ``real``,
    ``numeric`` or ``boolean``.  ``width`` is the length of a ``char`` column.
    """

    name: str
    kind: str
    nullable: bool = True
    width: int | None = None
    precision: int | None = None
    scale: int | None = None
    comment: str | None = None

    @property
    def spark_type(self) -> T.DataType:
        if self.kind in ("text", "char"):
            return T.StringType()
        if self.kind == "smallint":
            return T.ShortType()
        if self.kind == "integer":
            return T.IntegerType()
        if self.kind == "bigint":
            return T.LongType()
        if self.kind == "real":
            return T.FloatType()
        if self.kind == "numeric":
            return T.DecimalType(self.precision or 10, self.scale or 0)
        if self.kind == "boolean":
            return T.BooleanType()
        raise ValueError(f"unknown column kind {self.kind!r}")


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` of this table reference ``parent_columns`` of ``parent``."""

    name: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class DomainCheck:
    """CHECK (column IN values); a NULL column makes the check unknown and passes."""

    name: str
    column: str
    values: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[DomainCheck, ...] = ()
    entity: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def schema(self) -> T.StructType:
        fields = []
        for c in self.columns:
            meta = {"comment": c.comment} if c.comment else {}
            fields.append(T.StructField(c.name, c.spark_type, True, meta))
        return T.StructType(fields)


# The seven values allowed in country.continent by the declared CHECK constraint.
CONTINENTS = ("Asia", "Europe", "North America", "Africa", "Oceania", "Antarctica", "South America")

# Declared description of country.gnp.
GNP_COMMENT = "GNP is Gross national product"

CITY = TableSpec(
    name="city",
    columns=(
        # Declared integer; widened because ids pass 32 bits.
        ColumnSpec("id", "bigint", nullable=False),
        ColumnSpec("name", "text", nullable=False),
        ColumnSpec("country_code", "char", nullable=False, width=3),
        ColumnSpec("district", "text", nullable=False),
        ColumnSpec("population", "integer", nullable=False),
    ),
    primary_key=("id",),
    foreign_keys=(ForeignKey("foreign_key_country_code", ("country_code",), "country", ("code",)),),
)

COUNTRY = TableSpec(
    name="country",
    columns=(
        ColumnSpec("code", "char", nullable=False, width=3),
        ColumnSpec("name", "text", nullable=False),
        ColumnSpec("continent", "text", nullable=False),
        ColumnSpec("region", "text", nullable=False),
        ColumnSpec("surface_area", "real", nullable=False),
        ColumnSpec("indep_year", "smallint"),
        ColumnSpec("population", "integer", nullable=False),
        ColumnSpec("life_expectancy", "real"),
        ColumnSpec("gnp", "numeric", precision=10, scale=2, comment=GNP_COMMENT),
        ColumnSpec("gnp_old", "numeric", precision=10, scale=2),
        ColumnSpec("local_name", "text", nullable=False),
        ColumnSpec("government_form", "text", nullable=False),
        ColumnSpec("head_of_state", "text"),
        ColumnSpec("capital", "bigint"),
        ColumnSpec("code2", "char", nullable=False, width=2),
    ),
    primary_key=("code",),
    foreign_keys=(ForeignKey("foreign_key_capital", ("capital",), "city", ("id",)),),
    checks=(DomainCheck("check_continent", "continent", CONTINENTS),),
    # The API entity: five of the fifteen columns.
    entity=("code", "code2", "name", "continent", "population"),
)

COUNTRY_LANGUAGE = TableSpec(
    name="country_language",
    columns=(
        ColumnSpec("country_code", "char", nullable=False, width=3),
        ColumnSpec("language", "text", nullable=False),
        ColumnSpec("is_official", "boolean", nullable=False),
        ColumnSpec("percentage", "real", nullable=False),
    ),
    primary_key=("country_code", "language"),
    foreign_keys=(ForeignKey("foreign_key_country_code", ("country_code",), "country", ("code",)),),
)

WORLD: dict[str, TableSpec] = {s.name: s for s in (CITY, COUNTRY, COUNTRY_LANGUAGE)}
