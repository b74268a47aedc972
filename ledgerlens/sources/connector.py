"""Named sources and a connector that runs statements on them and logs each successful one.

A named source is a catalog namespace seen through its own child session (``newSession``): the
source's tables resolve unqualified there, and sessions of different sources do not see each
other's names. The relational server's tables and the database files are registered into their
namespaces as tables or temporary views, so one Spark plan can read both.

Every statement runs through ``spark.sql`` of its source - Spark parses it; nothing here classifies
statement text. A statement that produces columns is a query: its rows are all computed and counted,
and stored unless the caller only wants the statement timed. Commands (CREATE, INSERT, DROP)
run eagerly inside ``sql`` and return 0 rows. Only successful statements are logged; a failure
is re-raised with no log row.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.joins import join_sources
from ledgerlens.operators.query_log import query_stats
from ledgerlens.session import require_checkpoint_dir

RELATIONAL = "postgres"
DATABASE_FILE = "sqlite"


class UnknownSourceError(KeyError):
    pass


def _sql_text(value: str) -> str:
    """A string literal for SQL text: quoted, with backslashes and quotes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class NamedSource:
    """A source name, the catalog namespace holding its tables (``db`` or ``catalog.schema``), the
    child session that resolves unqualified names there, and the table format used when a
    statement creates a table (``None`` when the namespace lives on a database server)."""

    name: str
    namespace: str
    session: SparkSession
    provider: str | None = "parquet"

    def qualified(self, table: str) -> str:
        parts = [*self.namespace.split("."), table]
        return ".".join(f"`{p}`" for p in parts)

    def table_exists(self, table: str) -> bool:
        return self.session.catalog.tableExists(f"{self.namespace}.{table}")


def open_source(spark: SparkSession, name: str, location: str, namespace: str | None = None) -> NamedSource:
    """Create (if absent) the namespace of source ``name`` with its tables stored under ``location``."""
    namespace = namespace or f"{name}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION {_sql_text(location)}")
    child = spark.newSession()
    child.catalog.setCurrentDatabase(namespace)
    return NamedSource(name=name, namespace=namespace, session=child)


def open_server_source(spark: SparkSession, name: str, server, catalog: str, schema: str) -> NamedSource:
    """A source whose tables live on a relational server: Spark's JDBC table catalog is registered
    as ``catalog`` and statements run against ``schema`` on the server itself (CREATE, INSERT,
    SELECT, DROP). ``server`` is a ``relational.RelationalServer``."""
    prefix = f"spark.sql.catalog.{catalog}"
    spark.conf.set(prefix, "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
    for key, value in server.jdbc_options().items():
        spark.conf.set(f"{prefix}.{key}", value)
    child = spark.newSession()
    child.catalog.setCurrentCatalog(catalog)
    child.catalog.setCurrentDatabase(schema)
    return NamedSource(name=name, namespace=f"{catalog}.{schema}", session=child, provider=None)


def attach_parquet_table(source: NamedSource, table: str, path: str, ddl_columns: str) -> None:
    """Register existing Parquet data at ``path`` as ``table`` of ``source``. Dropping the table
    later removes the name only; the data at ``path`` is never touched."""
    source.session.sql(
        f"CREATE TABLE IF NOT EXISTS {source.qualified(table)} ({ddl_columns}) USING parquet LOCATION {_sql_text(path)}"
    )


def attach_view(source: NamedSource, table: str, df: DataFrame) -> None:
    """Expose a DataFrame (a JDBC read, database files) as ``table`` inside ``source``.

    Temporary views belong to one session, so the DataFrame is published as a global temporary
    view and the source's session gets a view of that name over it.
    """
    shared = f"{source.namespace}__{table}"
    df.createOrReplaceGlobalTempView(shared)
    source.session.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{table}` AS SELECT * FROM global_temp.`{shared}`")


def _store(result: DataFrame) -> DataFrame:
    require_checkpoint_dir(result.sparkSession)
    return result.checkpoint(eager=True)


def _compute(result: DataFrame) -> None:
    """Compute every row and column and keep none."""
    result.write.format("noop").mode("overwrite").save()


def _write_to(path: str) -> Callable[[DataFrame], DataFrame]:
    def write(result: DataFrame) -> DataFrame:
        result.write.mode("overwrite").parquet(path)
        return result.sparkSession.read.parquet(path)

    return write


class Connector:
    """Runs statements on named sources and keeps the history of the successful ones."""

    def __init__(self, spark: SparkSession, sources: dict[str, NamedSource], session_id: int | None = None):
        self.spark = spark
        self.sources = dict(sources)
        self.session_id = session_id if session_id is not None else uuid.uuid4().int & ((1 << 62) - 1)
        self._history: list[tuple] = []

    def source(self, name: str) -> NamedSource:
        if name not in self.sources:
            raise UnknownSourceError(f"unknown source {name!r}; known: {sorted(self.sources)}")
        return self.sources[name]

    def execute(self, statement: str, source: str = RELATIONAL, keep: bool = True) -> DataFrame:
        """Run ``statement`` on ``source`` and return its rows (no columns for commands).

        The statement runs once: the same pass computes all columns, counts the rows and stores them in
        the checkpoint folder, from where the returned DataFrame reads them. With ``keep=False`` nothing
        is stored: all columns are computed and the rows counted, and reading the returned DataFrame runs
        the statement again. That suits statements that are only timed, and scans of stored tables.
        """
        target = self.source(source)
        started = time.perf_counter()
        result = target.session.sql(statement)
        return self._record(source, statement, result, started, _store if keep else _compute)

    def track(self, source: str, description: str, df: DataFrame, path: str | None = None) -> DataFrame:
        """Run a DataFrame-API statement against ``source`` and log it under ``description``. Its rows are
        stored in the checkpoint folder, or as a Parquet table at ``path``, overwritten if present."""
        self.source(source)
        started = time.perf_counter()
        return self._record(source, description, df, started, _write_to(path) if path else _store)

    def _record(
        self, source: str, text: str, result: DataFrame, started: float, run: Callable[[DataFrame], DataFrame | None]
    ) -> DataFrame:
        if result.columns:
            seen = Observation()
            kept = run(result.observe(seen, F.count(F.lit(1)).alias("rows")))
            result = result if kept is None else kept
            rows = seen.get["rows"]
        else:
            rows = 0
        elapsed = time.perf_counter() - started
        self._history.append((self.session_id, dt.datetime.now(), source, text, elapsed, rows))
        return result

    def history(self) -> DataFrame:
        """This connector's log rows, in the layout of the stored query log."""
        return self.spark.createDataFrame(self._history, schemas.QUERY_LOG)

    def statistics(self) -> DataFrame:
        """Number of statements this connector ran, their mean and longest time and all rows returned."""
        return query_stats(self.history())

    def join_queries(
        self, relational_query: str, file_query: str, on: str | Sequence[str] | None = None, how: str = "inner"
    ) -> DataFrame:
        """Run one query on each source, log both and join the results.

        ``on`` defaults to all columns that both have; null keys match each other. Other names on both
        sides get the suffix of their source.
        """
        left = self.execute(relational_query, RELATIONAL)
        right = self.execute(file_query, DATABASE_FILE)
        return join_sources(left, right, on, how)

    def append_history(self, log_path: str) -> None:
        """Append this connector's log rows to the log table at ``log_path``."""
        self.history().write.mode("append").parquet(log_path)

    def cleanup(self, tables: dict[str, str]) -> DataFrame:
        """Drop each ``source -> table`` if present; report whether it existed before and after."""
        report = []
        for source_name, table in tables.items():
            src = self.source(source_name)
            before = src.table_exists(table)
            self.execute(f"DROP TABLE IF EXISTS {src.qualified(table)}", source_name)
            report.append((source_name, table, before, src.table_exists(table)))
        return self.spark.createDataFrame(
            report, "source string, table_name string, existed_before boolean, exists_after boolean"
        )


def key_violations(batch: DataFrame, table: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``batch`` that would break the primary key of ``table``: null key, key repeated in
    the batch, or key already in the table. Check before appending; the formats Spark writes do
    not enforce keys."""
    repeated = batch.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).select(key)
    existing = table.select(key).join(batch.select(key).distinct(), key, "inner")
    return (
        batch.where(F.col(key).isNull())
        .withColumn("violation", F.lit("null_key"))
        .unionByName(batch.join(repeated, key, "left_semi").withColumn("violation", F.lit("repeated_key")))
        .unionByName(batch.join(existing, key, "left_semi").withColumn("violation", F.lit("existing_key")))
    )
