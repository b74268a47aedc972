"""Statement-log cleaning and statistics.

A log row shipped twice is identical in every column; it is one statement. Deduplication is an
exact distinct over all columns (a shuffle keyed by the whole row, so no single value can make it
skew), and statistics are partial aggregates on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATIONAL_SOURCE = "postgres"
FILE_SOURCE = "sqlite"

LOG_COLUMNS = ["session_id", "timestamp", "database", "query", "execution_time", "rows_returned"]


def actual_source(database: Column) -> Column:
    """The source a statement ran on: exactly 'postgres' means the relational server; any other
    name, case variant, empty text or null ran on the database file."""
    return F.when(database == F.lit(RELATIONAL_SOURCE), F.lit(RELATIONAL_SOURCE)).otherwise(F.lit(FILE_SOURCE))


def distinct_statements(log: DataFrame) -> DataFrame:
    return log.select(*LOG_COLUMNS).distinct()


def clean_log(log: DataFrame) -> DataFrame:
    """Distinct log rows with their actual source, columns in reporting order."""
    return distinct_statements(log).select(
        "session_id",
        "timestamp",
        "database",
        actual_source(F.col("database")).alias("source"),
        "query",
        "execution_time",
        "rows_returned",
    )


def _stats_aggs():
    return [
        F.count(F.lit(1)).alias("total_queries"),
        F.avg("execution_time").alias("avg_execution_time"),
        F.max("execution_time").alias("max_execution_time"),
        F.coalesce(F.sum("rows_returned"), F.lit(0)).cast("long").alias("total_rows_returned"),
    ]


def query_stats(statements: DataFrame) -> DataFrame:
    """One row: count, mean and max execution time, total rows. Empty input: 0, null, null, 0."""
    return statements.agg(*_stats_aggs())


def query_stats_by(statements: DataFrame, *keys: str | Column) -> DataFrame:
    return statements.groupBy(*keys).agg(*_stats_aggs())


def _seconds(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("n/a")).otherwise(F.format_string("%.3f seconds", c))


def stats_lines(stats: DataFrame) -> DataFrame:
    """The statistics row as four printable lines (times to three decimals), with line_no."""
    lines = F.array(
        F.concat(F.lit("Statements: "), F.col("total_queries").cast("string")),
        F.concat(F.lit("Mean time: "), _seconds(F.col("avg_execution_time"))),
        F.concat(F.lit("Longest time: "), _seconds(F.col("max_execution_time"))),
        F.concat(F.lit("Rows fetched: "), F.col("total_rows_returned").cast("string")),
    )
    return stats.select(F.posexplode(lines).alias("_pos", "line")).select(
        (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


# Parts of a statement: comment, quoted text or name, number, word, and any other sign by itself.
STATEMENT_PARTS = (
    r"--[^\n]*"
    r"|'[^']*+(?:''[^']*+)*+'"
    r'|"[^"]*+"'
    r"|[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?|\.[0-9]+(?:[eE][+-]?[0-9]+)?"
    r"|[\p{L}_][\p{L}\p{N}_$]*"
    r"|\S"
)


def statement_shape(query: Column) -> Column:
    """The parts of a statement that stay when its values change, as one text.

    Comments, white space and letter case are dropped; all numbers read alike, and so do all quoted texts.
    An INSERT ends at the word VALUES, so its rows don't matter.
    """
    parts = F.regexp_extract_all(query, F.lit(STATEMENT_PARTS), F.lit(0))
    kept = F.transform(
        F.filter(parts, lambda part: ~part.startswith("--")),
        lambda part: F.when(part.startswith("'"), "'").when(part.rlike(r"^\.?[0-9]"), "0").otherwise(F.lower(part)),
    )
    values = F.array_position(kept, "values").cast("int")
    is_insert = (F.try_element_at(kept, F.lit(1)) == "insert") & (values > 0)
    return F.array_join(F.when(is_insert, F.slice(kept, F.lit(1), values)).otherwise(kept), " ")


def statement_costs(statements: DataFrame) -> DataFrame:
    """Runs, times and rows per source and statement shape, with the text of the slowest run. Of equally
    slow ones it is the smallest text."""
    slowest = F.min(F.struct(-F.col("execution_time"), F.col("query").alias("query")))
    return (
        statements.groupBy(actual_source(F.col("database")).alias("source"), statement_shape(F.col("query")).alias("shape"))
        .agg(
            slowest["query"].alias("slowest_query"),
            F.count(F.lit(1)).alias("runs"),
            F.sum("execution_time").alias("total_time"),
            F.avg("execution_time").alias("avg_execution_time"),
            F.max("execution_time").alias("max_execution_time"),
            F.sum("rows_returned").alias("total_rows_returned"),
        )
        .drop("shape")
    )
