"""Spark catalog tables with comments, properties and key constraints.

Each catalog entry is an external table backed by a `StoredTable`. Replacing a table writes the
new data before repointing the entry, and dropping a table does not delete its files.
"""

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from demoyard.errors import InvalidSpec, MissingSchema
from demoyard.operators.keys import (
    find_foreign_key_violations,
    find_primary_key_violations,
    require_no_violations,
)
from demoyard.sources.filesystem import Location
from demoyard.sources.stored import StoredTable

DROPPED_MARKER = "_DROPPED"


class Field(NamedTuple):
    """A column definition."""

    name: str
    type: str
    comment: str


class ForeignKey(NamedTuple):
    """A reference from `column` to `parent_column` of another table in the same schema."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, constraints and metadata. Without `fields`, the data's schema is used."""

    name: str
    comment: str = ""
    properties: Mapping[str, str] = field(default_factory=dict)
    fields: Sequence[Field] = ()
    primary_key: str | None = None
    foreign_keys: Sequence[ForeignKey] = ()

    def __post_init__(self):
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise InvalidSpec(
                f"a table name holds only letters, digits and '_': {self.name!r}"
            )

    def declared_keys(self) -> dict[str, str]:
        """Return the keys as table properties, as Spark's built-in catalog has no constraints."""
        keys = {
            f"foreign_key.{c}": f"{parent}.{pc}" for c, parent, pc in self.foreign_keys
        }
        return {"primary_key": self.primary_key, **keys} if self.primary_key else keys


def quote_identifier(*parts: str) -> str:
    """Quote a single-part or multipart SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Schema:
    """A catalog schema and the folder that stores its tables."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        catalog: str = "spark_catalog",
    ):
        for identifier in (catalog, name):
            if not identifier or "-" in identifier:
                raise InvalidSpec(
                    f"catalog and schema names can't be empty or hold '-': {identifier!r}"
                )
        self.spark = spark
        self.name = name
        self.folder = folder
        self.catalog = catalog

    def sql_name(self, *table: str) -> str:
        """Return the fully qualified name of the schema or one of its tables."""
        return quote_identifier(self.catalog, self.name, *table)

    def template_values(self) -> dict[str, str]:
        """Return the values of the catalog and schema placeholders in SQL templates."""
        return {"CATALOG": self.catalog, "SCHEMA": self.name}

    def ensure(self, create: bool = True) -> "Schema":
        """Create the schema if it is missing, or raise instead when `create` is false."""
        if create:
            managed_path = Location(
                self.spark, f"{self.folder}/managed-{uuid4().hex[:8]}"
            ).full_path()
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.sql_name()} LOCATION {quote_literal(managed_path)}"
            )
        elif not self.spark.catalog.databaseExists(self.sql_name()):
            raise MissingSchema(
                f"schema {self.sql_name()} doesn't exist and creation is off"
            )
        return self

    def drop(self) -> None:
        """Drop the schema and its tables from the catalog, if the schema exists."""
        if self.spark.catalog.databaseExists(self.sql_name()):
            for table in self.spark.sql(f"SHOW TABLES IN {self.sql_name()}").collect():
                stored_table = StoredTable(
                    self.spark, f"{self.folder}/{table.tableName}"
                )
                for folder in (
                    [] if table.isTemporary else stored_table.current_folders()
                ):
                    Location(self.spark, f"{folder}/{DROPPED_MARKER}").touch()
        self.spark.sql(f"DROP SCHEMA IF EXISTS {self.sql_name()} CASCADE")

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.sql_name(name))

    def table(self, name: str) -> DataFrame:
        """Return the named table as a DataFrame."""
        return self.spark.table(self.sql_name(name))

    def replace_table(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Replace a table. A key constraint violation leaves the existing table unchanged."""
        stored_table = StoredTable(self.spark, f"{self.folder}/{spec.name}")
        check = (
            (lambda staged_df: self._check_keys(spec, staged_df))
            if spec.declared_keys()
            else None
        )
        written_df = stored_table.replace(_cast_to_schema(df, spec), check)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(spec.name)}")
        return self._register(spec, stored_table, written_df)

    def restore(self, spec: TableSpec) -> bool:
        """Register a table that was written but never registered, and return whether it exists.

        This completes an interrupted load. A table that was previously registered in this catalog
        and then dropped is not restored.
        """
        if self.has_table(spec.name):
            return True
        stored_table = StoredTable(self.spark, f"{self.folder}/{spec.name}")
        markers = product(
            stored_table.current_folders(), (DROPPED_MARKER, self._entered_mark())
        )
        if not stored_table.exists() or any(
            Location(self.spark, "/".join(m)).exists() for m in markers
        ):
            return False
        self._register(spec, stored_table, stored_table.read())
        return True

    def _entered_mark(self) -> str:
        """Return the name of the marker file that records registration in this catalog.

        An in-memory catalog does not persist, so its marker is specific to the application.
        """
        is_persistent = self.spark.conf.get("spark.sql.catalogImplementation") == "hive"
        is_persistent = is_persistent or self.catalog != "spark_catalog"
        scope = self.sql_name() + (
            "" if is_persistent else self.spark.sparkContext.applicationId
        )
        return f"_ENTERED_{hashlib.sha256(scope.encode()).hexdigest()[:16]}"

    def _check_keys(self, spec: TableSpec, df: DataFrame) -> None:
        checks = [
            find_foreign_key_violations(
                f"fk_{column}", df, column, self.table(parent), parent_column
            )
            for column, parent, parent_column in spec.foreign_keys
        ]
        if spec.primary_key:
            checks.append(
                find_primary_key_violations(
                    f"pk_{spec.primary_key}", df, spec.primary_key
                )
            )
        require_no_violations(spec.name, checks)

    def _register(
        self, spec: TableSpec, stored_table: StoredTable, df: DataFrame
    ) -> DataFrame:
        comments = {f.name: f" COMMENT {quote_literal(f.comment)}" for f in spec.fields}
        columns = ", ".join(
            df.schema[index : index + 1].toDDL() + comments.get(name, "")
            for index, name in enumerate(df.schema.names)
        )
        properties = ", ".join(
            f"{quote_literal(name)} = {quote_literal(value)}"
            for name, value in {**spec.properties, **spec.declared_keys()}.items()
        )
        (folder,) = stored_table.current_folders()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(spec.name)} ({columns}) USING parquet "
            f"LOCATION {quote_literal(Location(self.spark, folder).full_path())} "
            f"COMMENT {quote_literal(spec.comment)} "
            + (f"TBLPROPERTIES ({properties})" if properties else "")
        )
        Location(self.spark, f"{folder}/{self._entered_mark()}").touch()
        return self.table(spec.name)


def _cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    casts = [
        f"CAST({quote_identifier(name)} AS {data_type}) {quote_identifier(name)}"
        for name, data_type, _ in spec.fields
    ]
    return df.selectExpr(*casts) if casts else df
