"""Streaming summaries and loads on small hand-built chunks: late rows, restarts, replays."""

import datetime as dt
import tempfile
from decimal import Decimal

from ledgerlens import schemas
from ledgerlens.operators import batches
from ledgerlens.streaming import loads, summaries
from ledgerlens.streaming.keyed_table import KeyedTable

T = dt.datetime


def _orders(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDERS)


def test_half_written_epochs_and_snapshots_are_not_read(spark):
    table = KeyedTable(tempfile.mkdtemp(prefix="ledgerlens-keyed-"), ["k"], compact_every=2)
    assert table.read(spark) is None
    write = table.batch_writer()
    for epoch in range(2):
        write(spark.createDataFrame([(1, epoch), (2, epoch)], "k long, v long"), epoch)
    # As after a crash in epoch 2: some of its rows and of its snapshot are there, its marker is not.
    part = spark.createDataFrame([(1, 2)], "k long, v long")
    part.write.parquet(table.epoch_path(2))
    part.write.parquet(f"{table.base_root()}/upto=2")
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, 1), (2, 1)]
    write(spark.createDataFrame([(1, 2), (3, 2)], "k long, v long"), 2)
    write(spark.createDataFrame([(3, 3)], "k long, v long"), 3)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, 2), (2, 1), (3, 3)]


def test_rerun_epoch_leaves_one_row_per_key(spark):
    table = KeyedTable(tempfile.mkdtemp(prefix="ledgerlens-keyed-"), ["k"])
    write = table.batch_writer()
    write(spark.createDataFrame([(1, 10), (2, 20)], "k long, v long"), 0)
    write(spark.createDataFrame([(1, 11)], "k long, v long"), 1)
    write(spark.createDataFrame([(1, 11)], "k long, v long"), 1)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, 11), (2, 20)]


def test_load_stream_skips_a_replayed_statement(spark):
    work = tempfile.mkdtemp(prefix="ledgerlens-loadstream-")
    sent = T(2024, 5, 1)
    given = ["id", "customer_id", "amount", "order_date", "status"]
    # Made-up INSERT rows for the test; batch 1 is sent again in the second chunk.
    b1 = [(1, 1, sent, given, 10, 7, "1.00", "2024-01-01 00:00:00", "x"),
          (1, 2, sent, given, 11, 7, "2.00", "2024-01-01 00:00:00", "x")]
    b2 = [(2, 1, sent, given, 12, 7, "3.00", "2024-01-01 00:00:00", "x")]
    b3 = [(3, 1, sent, given, 11, 8, "4.00", "2024-01-01 00:00:00", "x")]
    existing = spark.createDataFrame([(1, None, None, None, None)], schemas.ORDERS)
    spark.createDataFrame(b1 + b2, schemas.ORDER_INSERTS).coalesce(1).write.parquet(f"{work}/in/c1")
    spark.createDataFrame(b1 + b3, schemas.ORDER_INSERTS).coalesce(1).write.parquet(f"{work}/in/c2")
    stream = summaries.read_stream(spark, f"{work}/in", schemas.ORDER_INSERTS, files_per_trigger=1)
    loads.start_load(spark, stream, existing, batches.ORDERS, f"{work}/table", f"{work}/ck").awaitTermination()
    rows = loads.appended_rows(spark, batches.ORDERS, f"{work}/table")
    assert sorted((r.id, r.batch_id) for r in rows.collect()) == [(10, 1), (11, 1), (12, 2)]
    rejected = spark.read.parquet(loads.rejections_path(f"{work}/table")).collect()
    assert [(r.batch_id, r.reason) for r in rejected] == [(3, "existing_id")]


def test_compaction_keeps_the_newest_rows(spark):
    table = KeyedTable(tempfile.mkdtemp(prefix="ledgerlens-compact-"), ["k"], compact_every=2)
    write = table.batch_writer()
    expected = {}
    for epoch in range(7):
        changed = [(epoch % 3, epoch * 10), (None if epoch == 4 else 5, epoch)]
        write(spark.createDataFrame(changed, "k long, v long"), epoch)
        expected.update({k: v for k, v in changed})
    write(spark.createDataFrame([(0, 60), (5, 6)], "k long, v long"), 6)
    assert spark.read.parquet(table.base_root()).select("upto").distinct().count() == 3
    got = {r.k: r.v for r in table.read(spark).collect()}
    assert got == expected
