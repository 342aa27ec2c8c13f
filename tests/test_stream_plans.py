"""Live jobs read and compute their records no more often than they need to."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logtable.plans import balances as balance_plans
from logtable.plans import colours as colour_plans
from logtable.sources.logs import TABLE_SCHEMAS, table_path
from logtable.streaming import balances, changelogs, purchases, topics
from logtable.streaming.runtime import run_to_end
from tests.test_streaming import T0, same, write_arrivals


def payment(offset, key, amount, seq=-1, producer=-1, time="2026-05-01T00:00:00Z"):
    """A made-up transaction record."""
    value = None if amount is None else json.dumps({"name": key, "amount": amount, "time": time})
    return ("bank-transactions", 0, offset, T0 + dt.timedelta(minutes=offset), key, value, producer, seq)


def vote(offset, value):
    """A made-up vote record."""
    return ("colour-votes", 0, offset, T0 + dt.timedelta(minutes=offset), None, value)


PRODUCER = ", producer_id long, producer_seq int"
# Copies, retries, missing keys and values, and unreadable payloads, in two files.
PAYMENTS = [[payment(0, "ann", 5), payment(0, "ann", 5), payment(1, "bob", 7, seq=1, producer=3), payment(2, None, 9)],
            [payment(3, "ann", None), payment(4, "bob", 7, seq=1, producer=3), payment(5, "ann", 1, time="noon"),
             payment(1, "bob", 7, seq=1, producer=3), payment(6, "", 2), payment(7, "ann", -8), payment(8, "bob", 1)]]
VOTES = [[vote(0, "kai,blue"), vote(0, "kai,blue"), vote(1, None), vote(2, ",red"), vote(3, "lou,red")],
         [vote(4, "kai,red"), vote(5, "kai"), vote(6, "kai,pink"), vote(3, "lou,red"), vote(7, ","), vote(8, "lou,red"),
          vote(9, "kai,green")]]
CHANGELOGS = {
    "transaction_records": (changelogs.BALANCE_CHANGES, changelogs.bank_balance_stream_changelog,
                            balance_plans.bank_balance_changelog, PAYMENTS, PRODUCER),
    "vote_records": (changelogs.COLOUR_CHANGES, changelogs.favourite_colour_stream_changelog,
                     colour_plans.favourite_colour_changelog, VOTES, ""),
}


@pytest.mark.parametrize("table", CHANGELOGS)
def test_changelogs_of_odd_records(spark, tmp_path, table):
    _, stream, batch_form, files, columns = CHANGELOGS[table]
    write_arrivals(spark, str(tmp_path), table, files, columns)
    want = batch_form(spark, str(tmp_path))
    assert want.count() > 4
    for at_once in (None, 1):
        same(stream(spark, str(tmp_path), max_files_per_trigger=at_once).select(want.columns), want)


@pytest.mark.parametrize("table", CHANGELOGS)
def test_changelogs_read_their_records_once(spark, tmp_path, table):
    job, _, _, files, columns = CHANGELOGS[table]
    write_arrivals(spark, str(tmp_path), table, [files[0] + files[1]], columns)
    plans = []

    def changes(records, known):
        rows = job.changes(records, known)
        assert rows.collect()
        plans.append(rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0])
        return rows

    log = spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(table_path(str(tmp_path), table))
    run_to_end(job._replace(changes=changes).start(log, str(tmp_path / "run"), [0]))
    assert [plan.count("FileScan") + plan.count("InMemoryTableScan") for plan in plans] == [1]


def test_new_balances_decode_each_transaction_once(spark):
    empty = {name: spark.createDataFrame([], schema) for name, (schema, _) in balances.BALANCES.tables.items()}
    empty["output"] = spark.createDataFrame([], balances.BALANCES.output)
    records = spark.createDataFrame([payment(0, "ann", 5)], TABLE_SCHEMAS["transaction_records"])
    plan = balances.BALANCES.changes(records, empty)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate inline") == 1


def test_a_batch_publishes_the_balances_it_changes(spark, tmp_path):
    src, run, sent = str(tmp_path / "src"), str(tmp_path / "run"), {}

    def publish(rows, batch_id):
        sent[batch_id] = {(r.key, r.txn_count, r.balance) for r in rows.collect()}

    write_arrivals(spark, src, "transaction_records", [
        [payment(0, "ann", 5), payment(1, "bob", 7, seq=1, producer=3), payment(2, None, 9)],
        [payment(3, "cid", 1), payment(4, "cid", None)],
        # A copy, a retry, an unreadable payload, and two payments that count.
        [payment(0, "ann", 5), payment(5, "bob", 7, seq=1, producer=3), payment(6, "cid", 1, time="noon"),
         payment(7, "ann", -8, time="2026-04-01T00:00:00Z"), payment(8, "", 2)]], PRODUCER)
    run_to_end(balances.start_bank_balance(spark, src, run, max_files_per_trigger=1, publish=publish))
    assert sent[1] == {("cid", 1, 1)}
    assert sent[2] == {("ann", 2, -3), ("", 1, 2)}
    last = balances.read_balances(spark, run).where(F.col("key") == "ann").select(F.col("last_time").cast("long")).first()
    assert last[0] == int(T0.timestamp())


def test_topics_look_up_partitions_once(spark, tmp_path, monkeypatch):
    for table, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(str(tmp_path), table))
    asked, look_up = [], purchases.table_partitions

    def counted(session, base_dir, table):
        asked.append(table)
        return look_up(session, base_dir, table)

    monkeypatch.setattr(purchases, "table_partitions", counted)
    assert topics.result_topics_stream(spark, str(tmp_path)).count() == 0
    assert asked == ["purchase_records", "profile_records"]
