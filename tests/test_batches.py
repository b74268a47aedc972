"""INSERT batch rules: crafted batches, a sequential replay on the odd tables, and reruns."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import batches
from ledgerlens.plans import jobs, loading
from ledgerlens.plans.loading import load_batches, rejected_batches
from ledgerlens.plans.sources import connect_to_tables
from ledgerlens.sources import tables
from tests.batch_reference import replay
from tests.conftest import data_dir

SENT = dt.datetime(2024, 5, 1, 12, 0, 0)
ALL = ["id", "customer_id", "amount", "order_date", "status"]


def order_batch(batch_id, rows, given=ALL):
    # Made-up INSERT rows for the test: (id, customer_id, amount, order_date, status).
    return [(batch_id, i + 1, SENT, given, *r) for i, r in enumerate(rows)]


def decide(spark, raw, existing=(100,)):
    inserts = spark.createDataFrame(raw, schemas.ORDER_INSERTS)
    ids = spark.createDataFrame([(i,) for i in existing], "id long")
    d = batches.decide(inserts, ids, batches.ORDERS)
    return d.accepted_rows.collect(), {r.batch_id: (r.reason, r.rows, r.first_line) for r in d.rejections.collect()}


def test_rules_and_reasons(spark):
    ok = ("1", "2024-01-01 10:00:00", "completed")
    raw = (
        order_batch(1, [(1, 5, *ok), (2, 5, " 7.25 ", "2024-01-01T10:00:00", None)])
        + order_batch(2, [(3, 5, *ok), (None, 5, *ok)])
        + order_batch(3, [(4, 5, *ok), (5, 5, *ok), (4, 5, *ok)])
        + order_batch(4, [(6, 5, *ok), (100, 5, *ok)])
        + order_batch(5, [(7, 5, "12,50", "2024-01-01 10:00:00", "x"), (8, 5, "$4", "bad", "x")])
        + order_batch(6, [(9, 5, "40", "2024-02-30 10:00:00", "x")])
        + order_batch(7, [(10, 5, "-0.5", None, "x")], given=["id", "customer_id", "amount", "status"])
        + order_batch(8, [(11, 5, "1", "2024-01-01 10:00:00", "x")], given=["customer_id", "amount", "order_date", "status"])
        + order_batch(9, [(2, 5, *ok)])
        + order_batch(10, [(12, 5, "1.234", "2024-01-01 10:00:00", "x")])
    )
    raw += order_batch(1, [(1, 5, *ok)])  # a replayed copy of line 1 of batch 1
    accepted, rejected = decide(spark, raw)
    assert rejected == {
        2: ("null_id", 2, 2),
        3: ("duplicate_in_batch", 3, 1),
        4: ("existing_id", 2, 2),
        5: ("bad_amount", 2, 1),
        6: ("bad_timestamp", 1, 1),
        8: ("null_id", 1, 1),
        9: ("existing_id", 1, 1),
        10: ("bad_amount", 1, 1),
    }
    rows = {r.id: r for r in accepted}
    assert sorted(rows) == [1, 2, 10]
    assert rows[2].amount == pytest.approx(7.25) and rows[2].order_date == dt.datetime(2024, 1, 1, 10)
    assert rows[2].status is None and rows[2].date_defaulted is False
    assert rows[10].order_date == SENT and rows[10].date_defaulted is True


def test_acceptance_follows_batch_order_through_chains(spark):
    ok = ("1", "2024-01-01 10:00:00", "x")
    # Batch 2 loses id 1 to batch 1, which frees id 2 for batch 3, which then takes id 3 from batch 4.
    raw = (
        order_batch(1, [(1, 5, *ok)])
        + order_batch(2, [(1, 5, *ok), (2, 5, *ok)])
        + order_batch(3, [(2, 5, *ok), (3, 5, *ok)])
        + order_batch(4, [(3, 5, *ok), (4, 5, *ok)])
        + order_batch(5, [(4, 5, *ok)])
        + order_batch(6, [(5, 5, "bad", "2024-01-01 10:00:00", "x"), (3, 5, *ok)])
    )
    accepted, rejected = decide(spark, raw)
    assert sorted({r.batch_id for r in accepted}) == [1, 3, 5]
    assert rejected == {2: ("existing_id", 2, 1), 4: ("existing_id", 2, 1), 6: ("existing_id", 2, 2)}


@pytest.mark.parametrize("target,inserts,base", [
    (batches.CUSTOMERS, "customer_inserts", "crm_customers"),
    (batches.ORDERS, "order_inserts", "shop_orders"),
])
def test_matches_sequential_replay_on_odd_tables(spark, target, inserts, base):
    folder = data_dir("odd")
    d = batches.decide(tables.read_table(spark, folder, inserts), tables.read_table(spark, folder, base), target)
    got = d.rejections.toPandas().sort_values("batch_id").reset_index(drop=True)
    expected_rows, expected_rej = replay(
        pd.read_parquet(f"{folder}/{inserts}.parquet"),
        pd.read_parquet(f"{folder}/{base}.parquet", columns=["id"])["id"],
        target.value_columns, target.time_column, target.money_columns, target.name,
    )
    expected_rej = expected_rej.sort_values("batch_id").reset_index(drop=True)
    cols = ["target", "batch_id", "reason", "rows", "first_line"]
    assert got[cols].astype(str).values.tolist() == expected_rej[cols].astype(str).values.tolist()
    accepted = d.accepted_rows.select("id", "batch_id").toPandas().sort_values("id")
    assert accepted["id"].tolist() == sorted(expected_rows["id"].tolist())


def test_rerun_applies_no_batch_twice(spark):
    folder = data_dir("odd")
    table_dir = tempfile.mkdtemp(prefix="ledgerlens-load-")
    inserts = tables.order_inserts(spark, folder)
    existing = tables.orders(spark, folder)
    first = load_batches(spark, inserts, existing, batches.ORDERS, table_dir)
    first_rows = sorted(tuple(r) for r in first.collect())
    first_rejected = rejected_batches(spark, table_dir).count()
    again = load_batches(spark, inserts, existing, batches.ORDERS, table_dir)
    assert sorted(tuple(r) for r in again.collect()) == first_rows
    assert rejected_batches(spark, table_dir).count() == first_rejected
    assert again.groupBy("id").count().where(F.col("count") > 1).count() == 0


def test_unpublished_run_is_ignored_and_decided_again(spark):
    ok = ("1", "2024-01-01 10:00:00", "x")
    table_dir = tempfile.mkdtemp(prefix="ledgerlens-load-")
    existing = spark.createDataFrame([(100,)], "id long")
    # Batch 2 breaks two rules; its reason must stay the one that the first decision gives.
    raw = order_batch(1, [(1, 5, *ok), (2, 5, *ok)]) + order_batch(2, [(7, 5, "x", "2024-01-01 10:00:00", "x")])
    raw += order_batch(3, [(7, 5, *ok)])
    inserts = spark.createDataFrame(raw, schemas.ORDER_INSERTS)
    # Left behind by a run that stopped after half of its rows and before its rejections.
    half = batches.decide(inserts, existing, batches.ORDERS).accepted_rows.where("id <> 2")
    half.write.parquet(f"{table_dir}/runs/stopped/rows")
    assert rejected_batches(spark, table_dir) is None
    for _ in range(2):
        rows = load_batches(spark, inserts, existing, batches.ORDERS, table_dir)
        assert sorted(r.id for r in rows.collect()) == [1, 2, 7]
        assert [(r.batch_id, r.reason) for r in rejected_batches(spark, table_dir).collect()] == [(2, "bad_amount")]


def test_load_after_a_crash_while_publishing(spark):
    table_dir = tempfile.mkdtemp(prefix="ledgerlens-load-")
    os.makedirs(f"{table_dir}/published/_temporary")
    inserts = spark.createDataFrame(order_batch(1, [(1, 5, "1", "2024-01-01 10:00:00", "x")]), schemas.ORDER_INSERTS)
    existing = spark.createDataFrame([(100,)], "id long")
    for _ in range(2):
        assert [r.id for r in load_batches(spark, inserts, existing, batches.ORDERS, table_dir).collect()] == [1]


@pytest.mark.parametrize("load,table,source", [(loading.load_customer_batches, "customers", "sqlite"), (loading.load_order_batches, "orders", "postgres")])
def test_loaded_rows_show_in_their_source(spark, load, table, source):
    folder = data_dir("odd")
    conn = connect_to_tables(spark, folder)
    before = conn.execute(f"SELECT * FROM {table}", source, keep=False).count()
    appended = load(spark, folder, conn)
    shown = conn.execute(f"SELECT id FROM {table}", source)
    assert appended.count() > 0 and shown.count() == before + appended.count()
    assert appended.join(shown, "id", "left_anti").count() == 0


def test_table_scan_skips_ids_outside_the_new_range(spark, capsys, monkeypatch):
    inserts = spark.createDataFrame(order_batch(1, [(7, 5, "1", "2024-01-01 10:00:00", "x")]), schemas.ORDER_INSERTS)
    looked_up = []
    find = batches._batch_facts
    monkeypatch.setattr(batches, "_batch_facts", lambda keys, ids: looked_up.append(ids) or find(keys, ids))
    batches.decide(inserts, tables.orders(spark, data_dir("sf0.001")), batches.ORDERS)
    capsys.readouterr()
    looked_up[0].explain("formatted")
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,7)" in capsys.readouterr().out


def test_sources_show_loaded_rows_and_reports_count_them(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="ledgerlens-report-")
    first = sorted(map(str, jobs.load_and_report_job(spark, folder, work).collect()))
    conn = jobs.load_tables(spark, folder, work)
    orders, customers = conn.execute("SELECT * FROM orders", "postgres"), conn.execute("SELECT * FROM customers", "sqlite")
    appended = load_batches(spark, tables.order_inserts(spark, folder), tables.orders(spark, folder), batches.ORDERS, f"{work}/orders")
    assert appended.count() > 0
    assert orders.count() == tables.orders(spark, folder).count() + appended.count()
    counted = orders.join(customers.select(F.col("id").alias("customer_id")), "customer_id").groupBy("customer_id").count()
    again = jobs.load_and_report_job(spark, folder, work)
    assert sorted(map(str, again.collect())) == first
    assert {r.customer_id: r.order_count for r in again.collect()} == {r.customer_id: r["count"] for r in counted.collect()}
    stamps = spark.read.parquet(f"{work}/report/customer_value_profile").select("run_stamp").distinct()
    assert stamps.count() == 2


def test_late_lower_batch_cannot_take_an_applied_id(spark):
    ok = ("1", "2024-01-01 10:00:00", "x")
    inserts = spark.createDataFrame(order_batch(3, [(5, 5, *ok)]) + order_batch(4, [(6, 5, *ok)]), schemas.ORDER_INSERTS)
    applied = spark.createDataFrame([(5, 10)], "id long, batch_id long")
    d = batches.decide(inserts, spark.createDataFrame([], "id long"), batches.ORDERS, prior_accepted=applied)
    assert [(r.batch_id, r.reason, r.first_line) for r in d.rejections.collect()] == [(3, "existing_id", 1)]
    assert [r.id for r in d.accepted_rows.collect()] == [6]



def test_setup_smoke_join_and_rejection_summary_match_replay(spark):
    folder = data_dir("odd")
    smoke = jobs.setup_and_test_job(spark, folder, tempfile.mkdtemp(prefix="ledgerlens-setup-"))
    frames = {}
    rejected = []
    for target, inserts, base in [(batches.CUSTOMERS, "customer_inserts", "crm_customers"),
                                  (batches.ORDERS, "order_inserts", "shop_orders")]:
        stored = pd.read_parquet(f"{folder}/{base}.parquet")
        accepted, rej = replay(pd.read_parquet(f"{folder}/{inserts}.parquet"), stored["id"],
                               target.value_columns, target.time_column, target.money_columns, target.name)
        frames[target.name] = set(stored["id"]) | set(accepted["id"])
        rejected.append(rej)
    expected_ids = frames["customers"] & frames["orders"]
    assert sorted(r.id for r in smoke.select("id").collect()) == sorted(expected_ids)
    expected = pd.concat(rejected).groupby(["target", "reason"]).agg(batches=("batch_id", "count"), rows=("rows", "sum"))
    got = {(r.target, r.reason): (r.batches, r.rows) for r in loading.rejection_summary(spark, folder).collect()}
    assert got == {k: (int(v.batches), int(v.rows)) for k, v in expected.iterrows()}
