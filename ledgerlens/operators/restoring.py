"""Rows read back from the INSERT statements of a query log, to bring back tables that were dropped.

A statement is one log row, so it is taken apart by patterns inside Spark and its rows are exploded there.
Only INSERTs of plain literals are used: numbers, NULL and quoted text. Possessive repetition (``*+``) keeps
the patterns linear, whatever the length of a statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.query_log import actual_source

NUMBER = r"[-+]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:e[-+]?+[0-9]++)?+"
LITERAL = rf"(?:'[^']*+(?:''[^']*+)*+'|null\b|{NUMBER})"
VALUES_ROW = rf"\(\s*+{LITERAL}\s*+(?:,\s*+{LITERAL}\s*+)*+\)"
INSERT = (
    r"(?i)^\s*+insert\s++into\s++(customers|orders)\s*+\(([^()]*+)\)\s*+values\s*+"
    rf"({VALUES_ROW}\s*+(?:,\s*+{VALUES_ROW}\s*+)*+);?+\s*+\z"
)
DROP = r"(?i)^\s*+drop\s++table\s++(?:if\s++exists\s++)?+(customers|orders)\s*+;?+\s*+\z"

# The time column that each table fills in by itself.
DEFAULTED = {"customers": "created_at", "orders": "order_date"}
TABLE_SCHEMAS = {"customers": schemas.CUSTOMERS, "orders": schemas.ORDERS}


def _microseconds(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def with_next_drop(statements: DataFrame) -> DataFrame:
    """Add ``dropped_at``, the first strictly later drop of the same table on the same source.

    Statements are ordered within their hour only. A later hour's first drop comes from a table of one row
    per table and hour, so no task holds the whole history of a table.
    """
    table = ["source", "table_name"]
    hourly = statements.withColumn("hour", F.date_trunc("hour", "at").cast("timestamp_ntz"))
    drop = F.min(F.when(F.col("is_drop"), F.col("at")))
    later = Window.partitionBy(*table, "hour").orderBy(-_microseconds(F.col("at"))).rangeBetween(Window.unboundedPreceding, -1)
    later_hours = Window.partitionBy(*table).orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = hourly.groupBy(*table, "hour").agg(drop.alias("first")).select(*table, "hour", F.min("first").over(later_hours).alias("after_hour"))
    in_hour = hourly.withColumn("in_hour", drop.over(later))
    return in_hour.join(hours, [*table, "hour"]).withColumn("dropped_at", F.coalesce("in_hour", "after_hour")).drop("hour", "in_hour", "after_hour")


def _value(column: str) -> Column:
    """The text of a row's literal for ``column``; null if it is NULL or the statement doesn't list it."""
    literal = F.get("literals", F.array_position("given", column).cast("int") - 1)
    quoted = F.replace(F.substring(literal, F.lit(2), F.length(literal) - 2), F.lit("''"), F.lit("'"))
    return F.when(literal.startswith("'"), quoted).when(F.lower(literal) != "null", literal)


def inserted_rows(log: DataFrame) -> DataFrame:
    """One row per row that a logged INSERT wrote to ``customers`` or ``orders``, with the time at which its
    table was next dropped.

    A log row shipped twice counts once. Values that don't fit their column's type are null. A time column
    that the statement leaves out holds the statement's own time.
    """
    query = F.col("query")
    used = log.where(query.rlike(INSERT) | query.rlike(DROP)).distinct()
    inserted_into = F.regexp_extract(query, INSERT, 1)
    statements = used.select(
        actual_source(F.col("database")).alias("source"),
        F.lower(F.concat(inserted_into, F.regexp_extract(query, DROP, 1))).alias("table_name"),
        "session_id",
        F.col("timestamp").alias("at"),
        (inserted_into == "").alias("is_drop"),
        "query",
    )
    names = F.split(F.lower(F.regexp_replace(F.regexp_extract(query, INSERT, 2), r"[\s\"]", "")), ",")
    written = F.regexp_extract_all(F.regexp_extract(query, INSERT, 3), F.lit(f"(?i){VALUES_ROW}"), F.lit(0))
    rows = (
        with_next_drop(statements)
        .where("not is_drop")
        .select("source", "table_name", "session_id", F.col("at").alias("inserted_at"), "dropped_at", names.alias("given"), F.explode(written).alias("row"))
        .withColumn("literals", F.regexp_extract_all("row", F.lit(f"(?i){LITERAL}"), F.lit(0)))
    )
    values = {}
    for table, schema in TABLE_SCHEMAS.items():
        for field in schema.fields:
            value = _value(field.name).try_cast(field.dataType)
            if field.name == DEFAULTED[table]:
                value = F.when(F.array_contains("given", field.name), value).when(F.col("table_name") == table, F.col("inserted_at"))
            values[field.name] = value.alias(field.name)
    return rows.select("source", "table_name", "session_id", "inserted_at", "dropped_at", *values.values())


def last_dropped(rows: DataFrame, table: str) -> DataFrame:
    """The rows that ``table`` held on each source when it was last dropped, in the table's own columns."""
    own = rows.where(F.col("table_name") == table)
    latest = own.groupBy("source").agg(F.max("dropped_at").alias("dropped_at"))
    return own.join(latest, ["source", "dropped_at"], "left_semi").select("source", *TABLE_SCHEMAS[table].names)
