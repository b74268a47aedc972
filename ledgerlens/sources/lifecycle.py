"""Table lifecycle on named sources: declared DDL, create-if-absent and column descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas
from ledgerlens.sources.connector import (
    DATABASE_FILE,
    RELATIONAL,
    Connector,
    NamedSource,
    attach_view,
    key_violations,
)

# Columns filled with the load time when an INSERT omits them.
LOAD_TIME_DEFAULTS = {"created_at", "order_date"}

# Table name -> (source that holds it, declared schema).
TABLES = {
    "customers": (DATABASE_FILE, schemas.CUSTOMERS),
    "orders": (RELATIONAL, schemas.ORDERS),
}


def ddl_columns(schema: T.StructType, defaults: bool = True) -> str:
    """Column list for CREATE TABLE: declared types, NOT NULL keys and, where the table format
    supports them, load-time defaults."""
    parts = []
    for f in schema.fields:
        text = f"`{f.name}` {f.dataType.simpleString().upper()}"
        if not f.nullable:
            text += " NOT NULL"
        if defaults and f.name in LOAD_TIME_DEFAULTS:
            text += " DEFAULT localtimestamp()"
        parts.append(text)
    return ", ".join(parts)


def create_if_absent(connector: Connector, table: str) -> None:
    """CREATE TABLE IF NOT EXISTS on the table's source; an existing table and its rows stay."""
    source_name, schema = TABLES[table]
    src = connector.source(source_name)
    on_files = src.provider is not None
    using = f" USING {src.provider}" if on_files else ""
    connector.execute(
        f"CREATE TABLE IF NOT EXISTS {src.qualified(table)} ({ddl_columns(schema, defaults=on_files)}){using}",
        source_name,
    )


def show_loaded(connector: Connector, table: str, base: DataFrame, appended: DataFrame) -> None:
    """Let a source show ``table`` as loaded: the rows it had plus those a loader appended. The stored
    rows stay where they are."""
    source_name, schema = TABLES[table]
    columns = schema.fieldNames()
    attach_view(connector.source(source_name), table, base.select(*columns).unionByName(appended.select(*columns)))


def describe_columns(spark: SparkSession, sources: dict[str, NamedSource]) -> DataFrame:
    """One row per column of each declared table as the catalog holds it: position, name, type,
    nullability (as declared: Parquet does not enforce NOT NULL, the loaders do) and whether the
    column has a default."""
    rows = []
    for table, (source_name, declared) in TABLES.items():
        src = sources[source_name]
        stored = src.session.table(src.qualified(table)).schema
        for position, f in enumerate(stored.fields, start=1):
            rows.append(
                (
                    table,
                    position,
                    f.name,
                    f.dataType.simpleString().upper(),
                    declared[f.name].nullable,
                    "CURRENT_DEFAULT" in f.metadata,
                )
            )
    return spark.createDataFrame(
        rows,
        "table_name string, position int, column_name string, data_type string, nullable boolean, has_default boolean",
    )


class KeyViolationError(ValueError):
    pass


def append_rows(connector: Connector, table: str, rows: DataFrame) -> int:
    """Append ``rows`` to a declared table all or nothing, columns matched by name.

    Given columns are cast to the declared types; columns the rows do not carry take their
    default (the load time for created_at / order_date) or null. The batch is refused whole when
    a key is null, repeated in the batch or already in the table, since Parquet tables do not
    enforce keys. The INSERT runs through the connector, so it is logged. Returns the rows added.
    """
    source_name, schema = TABLES[table]
    src = connector.source(source_name)
    declared = {f.name: f.dataType for f in schema.fields}
    unknown = [c for c in rows.columns if c not in declared]
    if unknown:
        raise ValueError(f"columns not in {table}: {unknown}")
    typed = rows.select(*[F.col(c).cast(declared[c]).alias(c) for c in rows.columns])
    current = src.session.table(src.qualified(table))
    violations = key_violations(typed, current).limit(1).collect()
    if violations:
        raise KeyViolationError(f"{table}: {violations[0]['violation']} for id {violations[0]['id']}")
    view = f"ledgerlens_append_{table}"
    attach_view(src, view, typed)
    before = current.count()
    connector.execute(f"INSERT INTO {src.qualified(table)} BY NAME SELECT * FROM `{view}`", source_name)
    return src.session.table(src.qualified(table)).count() - before
