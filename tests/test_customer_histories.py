"""Cohorts, segment movement, merged accounts, column profiles and statement shapes on hand-made rows."""

import collections
import datetime as dt
import re

import pytest

from ledgerlens import schemas
from ledgerlens.operators import query_log
from ledgerlens.operators.cohorts import customer_months, retention
from ledgerlens.operators.column_profile import column_profile
from ledgerlens.operators.persons import account_map, person_profile
from ledgerlens.operators.segment_movement import segment_movement
from ledgerlens.plans import statement_log
from tests.conftest import data_dir

JAN, FEB, MAR, APR = (dt.date(2024, month, 1) for month in (1, 2, 3, 4))


def customers(spark, rows):
    return spark.createDataFrame([(i, None, email, None) for i, email in rows], schemas.CUSTOMERS)


def orders(spark, rows):
    made = [(i, c, a, d and dt.datetime(2024, d, 15), s) for i, (c, a, d, s) in enumerate(rows)]
    schema = "id long, customer_id long, amount string, order_date timestamp_ntz, status string"
    return spark.createDataFrame(made, schema).withColumn("amount", query_log.F.col("amount").cast(schemas.MONEY))


@pytest.fixture(scope="module")
def months(spark):
    rows = [(1, "250", 1, "x"), (1, None, 2, "x"), (1, "100", 4, "x"), (2, "10", 1, "x"), (3, None, 2, "x"), (3, "5", 4, "x")]
    unknown = [(9, "500", 1, "x"), (None, "500", 1, "x"), (1, "500", None, "x")]
    return customer_months(orders(spark, rows + unknown), customers(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d")]))


def test_retention_of_hand_made_cohorts(months):
    found = {(row.cohort, row.month): tuple(row)[2:6] for row in retention(months).collect()}
    assert found == {
        (JAN, JAN): (0, 2, 2, 100.0),
        (JAN, FEB): (1, 2, 1, 50.0),
        (JAN, APR): (3, 2, 1, 50.0),
        (FEB, FEB): (0, 1, 1, 100.0),
        (FEB, APR): (2, 1, 1, 100.0),
    }


def test_movement_counts_quiet_months(months):
    high, medium, low = "High Value", "Medium Value", "Low Value"
    assert set(map(tuple, segment_movement(months).collect())) == {
        (JAN, None, medium, 1), (JAN, None, low, 1),
        (FEB, medium, medium, 1), (FEB, low, low, 1), (FEB, None, low, 1),
        (MAR, medium, medium, 1), (MAR, low, low, 2),
        (APR, medium, high, 1), (APR, low, low, 2),
    }
    assert segment_movement(months.where("false")).count() == 0


def test_accounts_with_one_address_are_one_person(spark):
    accounts = account_map(customers(spark, [(5, " Ann@X.org"), (3, "ann@x.ORG "), (7, None), (8, " "), (9, "b@x.org")]))
    assert {tuple(row) for row in accounts.collect()} == {
        (5, 3, "ann@x.org"), (3, 3, "ann@x.org"), (7, 7, None), (8, 8, None), (9, 9, "b@x.org"),
    }
    bought = orders(spark, [(5, "150", 1, "completed"), (5, None, 1, "x"), (7, None, 1, "completed"), (1, "9", 1, "x"), (None, "9", 1, "x")])
    assert {tuple(row) for row in person_profile(bought, accounts).collect()} == {
        (3, "ann@x.org", 2, 2, 150, 1, "Low Value"),
        (7, None, 1, 1, None, 1, "Low Value"),
    }


def test_column_profile_counts_missing_blank_and_frequent_values(spark):
    rows = [("a", 1), ("a", None), ("a ", 1), ("", 1), ("  ", 2), (None, 3)]
    found = {row[0]: tuple(row)[1:] for row in column_profile(spark.createDataFrame(rows, "text string, n int")).collect()}
    assert found == {"text": (6, 1, 2, 4, 2), "n": (6, 1, 0, 3, 3)}
    empty = column_profile(spark.createDataFrame([], "text string, n int")).collect()
    assert {tuple(row) for row in empty} == {("text", 0, 0, 0, 0, 0), ("n", 0, 0, 0, 0, 0)}


@pytest.mark.parametrize(
    "same,one,other",
    [
        (True, "SELECT * FROM t WHERE a = 1", "select *\n from T -- it's 'odd'\nwhere A=20.5e3"),
        (True, "SELECT 'it''s' , x", "select 'a -- b',x"),
        (True, "INSERT INTO t (a) VALUES (1), ('x')", "insert into t(a) values ('values')"),
        (True, "SELECT a FROM t WHERE b < = .5", "SELECT a FROM t WHERE b <= 7"),
        (False, "SELECT a1 FROM t", "SELECT a2 FROM t"),
        (False, "SELECT 'a' 'b'", "SELECT 'a''b'"),
        (False, "SELECT 1", "SELECT '1'"),
        (False, "SELECT VALUES FROM t", "SELECT VALUES FROM u"),
        (False, "INSERT INTO t VALUES (1)", "INSERT INTO u VALUES (1)"),
    ],
)
def test_statement_shapes(spark, same, one, other):
    row = spark.createDataFrame([(one, other)], "a string, b string").select(*map(query_log.statement_shape, (query_log.F.col("a"), query_log.F.col("b"))))
    first, second = row.first()
    assert (first == second) == same


def test_statement_with_a_very_long_quoted_text(spark):
    long = "INSERT INTO t VALUES ('" + "it''s " * 100_000 + "')"
    rows = spark.createDataFrame([(long,), ("",)], "q string").select(query_log.statement_shape(query_log.F.col("q")))
    assert [row[0] for row in rows.collect()] == ["insert into t values", ""]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_slow_statement_report(spark, folder):
    """Against the same grouping worked out in Python over the whole log."""
    log = statement_log.ql.distinct_statements(statement_log.tables.query_log(spark, data_dir(folder))).collect()
    shapes = collections.defaultdict(list)
    part = re.compile(r"""--[^\n]*|('(?:[^']|'')*')|(\d[\d.]*)|(\w+)|(\S)""")
    for row in log:
        words = [
            "'" if quoted else "0" if number else (word or sign).lower()
            for quoted, number, word, sign in part.findall(row.query)
            if quoted or number or word or sign
        ]
        if words and words[0] == "insert" and "values" in words:
            words = words[: words.index("values") + 1]
        shapes["postgres" if row.database == "postgres" else "sqlite", tuple(words)].append(row)
    expected = {
        (source, min((-r.execution_time, r.query) for r in rows)[1], len(rows), max(r.execution_time for r in rows), sum(r.rows_returned for r in rows))
        for (source, _), rows in shapes.items()
    }
    found = statement_log.slow_statement_report(spark, data_dir(folder)).collect()
    assert len(found) == len(expected)
    assert {(r.source, r.slowest_query, r.runs, r.max_execution_time, r.total_rows_returned) for r in found} == expected
    assert sum(r.runs for r in found) == len(log)
    assert all(abs(r.avg_execution_time * r.runs - r.total_time) < 1e-6 * r.total_time + 1e-9 for r in found)
