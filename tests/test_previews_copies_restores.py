"""Load previews, refreshed copies, tables restored from the log and reorder forecasts."""

import bisect
import collections
import datetime as dt
import sqlite3

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import purchases, restoring, valuation
from ledgerlens.operators.profile_changes import profile_changes
from ledgerlens.operators.reordering import customer_history, reorder_chance
from ledgerlens.operators.table_changes import table_changes
from ledgerlens.plans import copies, customers, loading, statement_log
from ledgerlens.session import run_folder
from ledgerlens.sources import tables
from tests.conftest import data_dir

NOON = dt.datetime(2024, 5, 1, 12)


def full_profile(orders, people):
    profile = purchases.customer_profile(orders, people).checkpoint()
    scored = valuation.with_engagement(valuation.with_segment(profile))
    return {row.customer_id: row for row in scored.collect()}


def expected_changes(people, orders, new_people, new_orders):
    """The two profiles worked out one after the other and compared customer by customer."""
    before = full_profile(orders, people)
    after = full_profile(orders.unionByName(new_orders.select(*orders.columns)), people.unionByName(new_people.select(*people.columns)))
    expected = set()
    for customer, now in after.items():
        then = before.get(customer)
        had, has = ((row and row.engagement_score or 0) > 90 for row in (then, now))
        segment = then and then.segment
        if segment != now.segment or had != has:
            coupon = None if had == has else "gained" if has else "lost"
            new = now.order_count - (then.order_count if then else 0)
            expected.add((customer, segment, now.segment, then and then.total_spent, now.total_spent, new, coupon))
    return expected


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_load_preview_equals_two_profiles(spark, folder):
    decided = loading.decide_waiting_batches(spark, data_dir(folder))
    stored = tables.customers(spark, data_dir(folder)), tables.orders(spark, data_dir(folder))
    expected = expected_changes(*stored, decided["customers"].accepted_rows, decided["orders"].accepted_rows)
    found = [tuple(row) for row in loading.load_preview(spark, data_dir(folder)).select(*PREVIEW).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


PREVIEW = ["customer_id", "segment_before", "segment_after", "spent_before", "spent_after", "new_orders", "coupon_change"]


def test_preview_of_hand_made_rows(spark):
    def people(*ids):
        return spark.createDataFrame([(i, None, None, None) for i in ids], schemas.CUSTOMERS)

    def bought(*rows):
        made = spark.createDataFrame([(i, c, a, None, "completed") for i, (c, a) in enumerate(rows)], "id long, customer_id long, amount string, order_date timestamp_ntz, status string")
        return made.withColumn("amount", F.col("amount").cast(schemas.MONEY))

    # Customer 5 ordered before they were known. Customer 1 loses the coupon to the new largest spend of 3.
    stored = people(1, 2, 3), bought((1, "150"), (2, None), (5, "250"), (None, "900"))
    new = people(5, 6), bought((3, "9000"), (2, "210"))
    found = {tuple(row) for row in profile_changes(*stored, *new).select(*PREVIEW).collect()}
    assert found == expected_changes(*stored, *new)
    assert {row[0]: (row[1], row[5], row[6]) for row in found} == {
        1: ("Low Value", 0, "lost"), 2: ("Low Value", 1, "gained"), 3: (None, 1, "gained"), 5: (None, 1, None),
    }
    assert profile_changes(*stored, people(), bought()).count() == 0


def test_changes_between_two_states(spark):
    columns = "id long, `a b` string"
    before = spark.createDataFrame([(1, "x"), (2, None), (3, "x"), (4, "x "), (5, "x"), (5, "x"), (None, "x")], columns)
    after = spark.createDataFrame([(1, "x"), (2, ""), (4, "x"), (5, "x"), (None, "x"), (6, None), (7, "y"), (7, "y")], columns)
    found = {tuple(row) for row in table_changes(before, after).collect()}
    assert found == {(2, "updated"), (3, "deleted"), (4, "updated"), (5, "deleted"), (6, "inserted"), (7, "inserted")}


def test_copy_follows_its_source(spark):
    folder = run_folder(spark, "copy-test")
    with pytest.raises(ValueError):
        copies.read_copy(spark, folder)
    states = [[(1, "a"), (2, "b")], [(2, "B"), (-9, None)], [(2, "B"), (-9, None)], []]
    changes = [{(1, "inserted"), (2, "inserted")}, {(1, "deleted"), (2, "updated"), (-9, "inserted")}, set(), {(2, "deleted"), (-9, "deleted")}]
    for state, expected in zip(states, changes):
        found = copies.refresh_copy(spark.createDataFrame(state, "id long, v string"), folder)
        assert {tuple(row) for row in found.collect()} == expected
        assert sorted(map(tuple, copies.read_copy(spark, folder).collect())) == sorted(state)


def test_large_copies_are_compared_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_COMPARED", 1_000)
    folder = run_folder(spark, "copy-test")
    for rows, changed in ((10_000, 10_000), (20_000, 10_000)):
        found = copies.refresh_copy(spark.range(rows), folder)
        assert found.count() == changed
        assert len(found.inputFiles()) >= 10


def logged(spark, *rows):
    """A log of (hour after noon, database, statement), made up for the test."""
    made = [(1, NOON + dt.timedelta(hours=hour), database, query, 0.1, 0) for hour, database, query in rows]
    return spark.createDataFrame(made, schemas.QUERY_LOG)


def test_inserts_in_any_spelling(spark):
    text = "it''s (1, 2),\n''NULL''; " * 20_000
    log = logged(
        spark,
        (0, "postgres", "insert  INTO Customers(ID,Email , name)values(1,null,'a''b'),( 2 , 'x,(y)' , '' ) ;"),
        (0, "postgres", "insert  INTO Customers(ID,Email , name)values(1,null,'a''b'),( 2 , 'x,(y)' , '' ) ;"),
        (0.1, None, f"INSERT INTO customers (id, name, created_at) VALUES (3, '{text}', NULL)"),
        (0.2, "postgres", "INSERT INTO orders (id, amount) VALUES (-4, 12.50)"),
        (0.2, "postgres", "INSERT INTO orders (id) SELECT 1"),
        (0.2, "postgres", "INSERT INTO orders (id) VALUES (1 + 1)"),
        (0.2, "postgres", "INSERT INTO others (id) VALUES (1)"),
        (0.2, "postgres", "DROP TABLE orders"),
        (0.3, "Postgres", "DROP TABLE orders"),
        (9, "postgres", " drop table IF EXISTS Customers;"),
        (10, "postgres", "DROP TABLE customers"),
    )
    names = ["source", "table_name", "id", "name", "email", "created_at", "order_date", "amount", "dropped_at"]
    found = {tuple(str(v) if v is not None else None for v in row) for row in restoring.inserted_rows(log).select(*names).collect()}
    noon, dropped = str(NOON), str(NOON + dt.timedelta(hours=9))
    assert found == {
        ("postgres", "customers", "1", "a'b", None, noon, None, None, dropped),
        ("postgres", "customers", "2", "", "x,(y)", noon, None, None, dropped),
        ("sqlite", "customers", "3", text.replace("''", "'"), None, None, None, None, None),
        ("postgres", "orders", "-4", None, None, None, str(NOON + dt.timedelta(hours=0.2)), "12.50", None),
    }
    assert [row.id for row in restoring.last_dropped(restoring.inserted_rows(log), "customers").orderBy("id").collect()] == [1, 2]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_restored_rows_equal_those_a_database_inserts(spark, folder):
    """Every logged INSERT is run in SQLite, and drops are looked up one by one."""
    log = {tuple(row) for row in tables.query_log(spark, data_dir(folder)).collect()}
    db = sqlite3.connect(":memory:")
    db.execute("CREATE TABLE customers (id INTEGER, name TEXT, email TEXT, created_at TEXT DEFAULT 'own')")
    db.execute("CREATE TABLE orders (id INTEGER, customer_id INTEGER, amount REAL, order_date TEXT DEFAULT 'own', status TEXT)")
    drops = collections.defaultdict(list)
    for _, at, database, query, *_ in log:
        if query.upper().startswith("DROP"):
            drops[database == "postgres", query.split()[-1]].append(at)
    expected = collections.Counter()
    for session, at, database, query, *_ in log:
        if query.upper().startswith("INSERT"):
            table = query.split()[2]
            later = sorted(drops[database == "postgres", table])
            place = bisect.bisect_right(later, at)
            db.execute(query)
            for row in db.execute(f"SELECT * FROM {table}"):
                values = tuple(str(at) if value == "own" else value for value in row)
                expected[session, at, later[place] if place < len(later) else None, database == "postgres", values] += 1
            db.execute(f"DELETE FROM {table}")
    found = collections.Counter()
    result = statement_log.restore_from_log(spark, data_dir(folder))
    for row in result.collect():
        own = (row.name, row.email, row.created_at and str(row.created_at))
        order = (row.customer_id, row.amount and float(row.amount), row.order_date and str(row.order_date), row.status)
        values = (row.id, *(own if row.table_name == "customers" else order))
        found[row.session_id, row.inserted_at, row.dropped_at, row.source == "postgres", values] += 1
    assert found == expected and found


def separation(rows, measure):
    """The share of pairs, one who ordered again and one who didn't, that ``measure`` puts in order."""
    again = sorted(getattr(row, measure) for row in rows if row.ordered_again)
    ordered = sum(
        (len(again) - bisect.bisect_right(again, value)) + (bisect.bisect_right(again, value) - bisect.bisect_left(again, value)) / 2
        for value in (getattr(row, measure) for row in rows if not row.ordered_again)
    )
    return ordered / len(again) / (len(rows) - len(again))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_is_calibrated_and_separates(spark, folder):
    rows = customers.reorder_forecast(spark, data_dir(folder)).collect()
    assert separation(rows, "probability") >= separation(rows, "past_orders") - 0.02
    assert abs(sum(row.probability for row in rows) - sum(row.ordered_again for row in rows)) < 0.05 * len(rows)


def test_forecast_does_not_see_later_orders(spark):
    cutoff = dt.datetime(2024, 10, 1)
    people, orders = tables.customers(spark, data_dir("sf0.001")), tables.orders(spark, data_dir("sf0.001"))

    def forecast(seen):
        history = customer_history(seen, people, cutoff).checkpoint()
        return {row[0]: row[1] for row in history.select("customer_id", reorder_chance(history, cutoff)).collect()}

    early = orders.where(F.col("order_date") < F.lit(cutoff).cast("timestamp_ntz"))
    assert forecast(orders) == forecast(early) != {}
    assert forecast(orders.where("false")) == {}
    first = early.where(F.col("order_date") >= F.lit("2024-08-01").cast("timestamp_ntz"))
    assert set(forecast(first).values()) == {0.5}
