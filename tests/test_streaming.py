"""Streams read a table split into ordered parts, stop, restart, and equal the batch result."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskframe.plans import history, orders
from riskframe.sources.snapshot import bucket_folders, merge_latest, read_batches, read_snapshot
from riskframe.streaming import history as stream_history
from riskframe.streaming import messages as stream_messages
from riskframe.streaming import orders as stream_orders
from tests.conftest import assert_same_rows


def split_parts(src: str, folder: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files in file order, with increasing modification times."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def staged(src: str, parts: int, first: int):
    """A source folder holding the first ``first`` parts, and a function adding the rest."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    hold = tempfile.mkdtemp(prefix="stream-hold-")
    paths = split_parts(src, hold, parts)
    for p in paths[:first]:
        os.link(p, os.path.join(folder, os.path.basename(p)))

    def add_rest():
        for p in paths[first:]:
            os.link(p, os.path.join(folder, os.path.basename(p)))

    return folder, add_rest


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="stream-out-")


def test_history_snapshot_survives_restart(spark, sf0001, out_dir):
    src, add_rest = staged(f"{sf0001}/loan_history.parquet", 6, 2)
    stream_history.stream_history_snapshot(spark, sf0001, out_dir, source=src, max_files_per_trigger=1)
    add_rest()
    got = stream_history.stream_history_snapshot(spark, sf0001, out_dir, source=src, max_files_per_trigger=1)
    assert_same_rows(rows(got), rows(history.loan_status_snapshot(spark, sf0001)))


def test_order_tickets_survive_restart(spark, sf0001, out_dir):
    src, add_rest = staged(f"{sf0001}/order_log.parquet", 7, 3)
    stream_orders.stream_order_tickets(spark, sf0001, out_dir, source=src, max_files_per_trigger=1)
    add_rest()
    got = stream_orders.stream_order_tickets(spark, sf0001, out_dir, source=src, max_files_per_trigger=1)
    assert_same_rows(rows(got), rows(orders.order_tickets(spark, sf0001)))


def test_redelivered_parts_become_late_rows(spark, sf0001, out_dir):
    src, _ = staged(f"{sf0001}/order_log.parquet", 4, 4)
    stream_orders.stream_order_tickets(spark, sf0001, out_dir, source=src, max_files_per_trigger=1)
    # Deliver the first part again under a new name: every row is a late copy.
    first = sorted(os.listdir(src))[0]
    copy = os.path.join(src, "part-900.parquet")
    shutil.copyfile(os.path.join(src, first), copy)
    os.utime(copy, (2_000_000, 2_000_000))
    got = stream_orders.stream_order_tickets(spark, sf0001, out_dir, source=src, max_files_per_trigger=1)
    assert_same_rows(rows(got), rows(orders.order_tickets(spark, sf0001)))
    late = stream_orders.late_rows(spark, out_dir)
    places = pq.read_table(copy).to_pandas()
    assert late.count() == places.loc[places["type_name"] == "Place", "seq"].nunique()


def test_open_orders_survive_restart(spark, sf0001, out_dir):
    src, add_rest = staged(f"{sf0001}/order_log.parquet", 5, 2)
    stream_orders.stream_open_orders(spark, sf0001, out_dir, source=src, max_files_per_trigger=1)
    add_rest()
    got = stream_orders.stream_open_orders(spark, sf0001, out_dir, source=src, max_files_per_trigger=1)
    assert_same_rows(rows(got), rows(orders.open_orders(spark, sf0001)))


def newest_first(src: str, parts: int) -> str:
    """A source folder whose files were written in reverse: the last rows of ``src`` are in the oldest file."""
    folder, _ = staged(src, parts, parts)
    for i, name in enumerate(sorted(os.listdir(folder), reverse=True)):
        os.utime(os.path.join(folder, name), (1_000_000 + i, 1_000_000 + i))
    return folder


def test_open_orders_of_waiting_files_in_any_order(spark, sf0001, out_dir):
    src = newest_first(f"{sf0001}/order_log.parquet", 5)
    got = stream_orders.stream_open_orders(spark, sf0001, out_dir, source=src)
    assert_same_rows(rows(got), rows(orders.open_orders(spark, sf0001)))


def test_tickets_of_waiting_files_in_any_order(spark, sf0001, out_dir):
    src = newest_first(f"{sf0001}/order_log.parquet", 5)
    got = stream_orders.stream_order_tickets(spark, sf0001, out_dir, source=src)
    assert_same_rows(rows(got), rows(orders.order_tickets(spark, sf0001)))
    assert stream_orders.late_rows(spark, out_dir).count() == 0


def test_snapshot_is_not_rewritten_for_every_batch(spark, sf0001, out_dir):
    history_file = tempfile.mkdtemp(prefix="loans-") + "/loan_history.parquet"
    # Made-up loans, one record each.
    made_up = spark.range(800).selectExpr("id AS loan_id", "1L AS period", "DATE'2020-01-31' AS period_end",
                                          "'Current' AS period_end_lstat", "1D AS balance", "0D AS amount_paid")
    pq.write_table(made_up.toArrow(), history_file)
    src, _ = staged(history_file, 8, 8)
    got = stream_history.stream_history_snapshot(spark, sf0001, out_dir, source=src, max_files_per_trigger=1)
    assert got.count() == got.select("loan_id").distinct().count() == 800
    # Runs of 1, 2, 1, 4, 1, 2, 1 and 8 batches; a rewrite for every batch would be 3,600 rows.
    written = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    assert written.schema(got.schema).parquet(f"{out_dir}/snapshot").count() == 2000


def test_replayed_batch_issues_the_same_ids(spark, sf0001, out_dir):
    log = spark.read.parquet(f"{sf0001}/order_log.parquet")
    middle = log.agg(F.percentile_approx("seq", 0.5)).first()[0]
    stream_orders.number_orders(log.where(F.col("seq") <= middle), 0, out_dir, 0)
    second = log.where(F.col("seq") > middle)
    first_try = rows(stream_orders.number_orders(second, 1, out_dir, 0))
    assert_same_rows(rows(stream_orders.number_orders(second, 1, out_dir, 0)), first_try)
    stored = read_batches(spark, f"{out_dir}/tickets", stream_orders._ticket_schema(spark))
    assert_same_rows(rows(stored), rows(orders.order_tickets(spark, sf0001)))


def test_busy_account_is_numbered_by_several_tasks(spark, sf0001, out_dir):
    log = spark.read.parquet(f"{sf0001}/order_log.parquet").withColumn("account", F.col("seq") * 0 + 1)
    # As with a large batch: no merging of small partitions, and rows too large to broadcast.
    large = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in large.items():
        spark.conf.set(name, value)
    try:
        tickets = stream_orders.number_orders(log, 0, out_dir, 0)
    finally:
        for name in large:
            spark.conf.unset(name)
    assert tickets.select(F.input_file_name()).distinct().count() > 3
    assert tuple(tickets.agg(F.count_distinct("order_id"), F.max("order_id")).first()) == (tickets.count(),) * 2


def test_merge_rewrites_only_touched_buckets(spark, out_dir):
    table, rows_of = f"{out_dir}/t", lambda ids, period: spark.createDataFrame(
        [(i, period) for i in ids], "loan_id bigint, last_period bigint")
    merge_latest(rows_of(range(200), 1), table)
    before = bucket_folders(spark, table)
    merge_latest(rows_of([7], 2), table)
    after = bucket_folders(spark, table)
    assert len(before) > 20 and after.keys() == before.keys()
    assert sum(after[b] != before[b] for b in before) == 1
    merge_latest(rows_of([7, 8], 0), table)
    got = read_snapshot(spark, table, rows_of([], 0).schema)
    assert sorted(map(tuple, got.collect())) == [(i, 2 if i == 7 else 1) for i in range(200)]
    assert read_snapshot(spark, f"{out_dir}/none", got.schema).count() == 0


def test_message_routing_writes_each_row_once_per_channel(spark, sf0001, out_dir):
    src, add_rest = staged(f"{sf0001}/broker_messages.parquet", 4, 1)
    stream_messages.stream_message_routing(spark, sf0001, out_dir, source=src, max_files_per_trigger=1)
    add_rest()
    got = stream_messages.stream_message_routing(spark, sf0001, out_dir, source=src, max_files_per_trigger=1)
    assert_same_rows(rows(got), rows(orders.route_messages(spark, sf0001)))


def test_snapshot_merge_is_idempotent_and_order_free(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="hist-parts-")
    paths = split_parts(f"{sf0001}/loan_history.parquet", folder, 4)
    want = rows(history.loan_status_snapshot(spark, sf0001))
    forward = tempfile.mkdtemp(prefix="snap-")
    history.loan_status_snapshot(spark, sf0001, forward, parts=paths)
    # Merging the same parts again, backwards, into the same table changes nothing.
    again = history.loan_status_snapshot(spark, sf0001, forward, parts=list(reversed(paths)))
    assert_same_rows(rows(again), want)
    backward = history.loan_status_snapshot(spark, sf0001, tempfile.mkdtemp(prefix="snap-"),
                                            parts=list(reversed(paths)))
    assert_same_rows(rows(backward), want)
