"""What the jobs keep and shuffle for their rows. All payments are made up for the tests."""

import datetime
import os
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from payguard.operators import history
from payguard.operators import transactions as txn
from payguard.plans import jobs, queries
from payguard.plans.layers import Landing
from payguard.schemas import LINE_SCHEMA, LISTING_SCHEMA, RAW_SCHEMA
from payguard.sources import tables

PAYMENT = (1, "PAYMENT", 10.0, "C1", 20.0, 10.0, "M1", 0.0, 0.0, 0, 0)


def test_brief_results_leave_no_files(spark, scratch):
    rows = spark.range(10)
    with tables.briefly_stored(rows) as kept:
        folder = os.path.dirname(kept.inputFiles()[0].removeprefix("file://"))
        assert sorted(r.id for r in kept.collect()) == list(range(10)) and os.path.exists(folder)
    assert not os.path.exists(folder)


def test_stored_results_are_small_enough_to_broadcast(spark):
    few = tables.stored(spark.range(5).join(spark.range(5).withColumnRenamed("id", "other"), F.col("id") == F.col("other")))
    plan = spark.range(10**7).join(few, "id", "left_semi")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_lines_meet_without_their_hashed_keys(spark):
    lines = spark.createDataFrame([PAYMENT, PAYMENT], RAW_SCHEMA).withColumns(
        {"file_path": F.lit("a.csv"), "line_no": F.lit(1), "ingestion_date": F.current_date()}
    )
    keyed = txn.keyed_batch(lines)
    survivors = txn.surviving_lines(txn.with_violations(keyed))
    shuffled = survivors._jdf.queryExecution().executedPlan().toString().split("Exchange")[1]
    assert "sha2" not in shuffled
    assert [r.transaction_id for r in survivors.collect()] == [keyed.first().transaction_id]


def test_lines_are_combined_only_after_they_have_met(spark):
    lines = spark.createDataFrame([PAYMENT, PAYMENT], RAW_SCHEMA).withColumns(
        {"file_path": F.lit("a.csv"), "line_no": F.lit(1), "ingestion_date": F.current_date(), txn.ARRIVED: F.lit(1)}
    )
    validated = txn.with_violations(txn.keyed_batch(lines, txn.ARRIVED))
    runs = validated.withColumn(history.VALID_FROM, F.current_date())
    for decided in (txn.surviving_lines(validated), txn.surviving_lines_of_files(validated), history.silver_history(runs)):
        above, *below = decided._jdf.queryExecution().executedPlan().toString().split("Exchange")
        assert len(below) == 1 and "Aggregate" in above and "Aggregate" not in below[0]
        assert decided.count() == 1


def test_payments_in_context_carry_their_keys_as_bytes(spark, scratch):
    path = "/in/paysim_transactions_20240301.csv"
    spark.createDataFrame([(path, path[4:], 9, 1)], LISTING_SCHEMA).write.parquet(f"{scratch}/landing_files.parquet")
    spark.createDataFrame([(path, 1, *PAYMENT)], LINE_SCHEMA).write.parquet(f"{scratch}/payment_lines.parquet")
    with mock.patch.object(queries, "stored", side_effect=tables.stored) as kept:
        context = queries.payment_in_context(spark, scratch)
    assert dict(kept.call_args.args[0].dtypes)["transaction_id"] == "binary"
    silver = queries.scored_transactions(spark, scratch)
    assert [r.transaction_id for r in context.collect()] == [r.transaction_id for r in silver.collect()]


def test_partitions_are_written_side_by_side(spark, scratch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, during = spark.conf.get(name), []
    rows = spark.range(9).withColumn("part", F.col("id") % 3)
    parquet = DataFrameWriter.parquet

    def noted(writer, *args, **kwargs):
        during.append(int(spark.conf.get(name)))
        return parquet(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", noted):
        tables.append(rows, scratch, "part", gathered=True)
        tables.replace_partitions(spark, rows.filter("part < 2"), scratch, "part", [0, 1, 2])
    assert min(during[:2]) > 0 and spark.conf.get(name) == before
    assert sorted(r.id for r in tables.read_table(spark, scratch).collect()) == [0, 1, 3, 4, 6, 7]


def test_lines_of_files_travel_without_their_hashed_keys(spark):
    lines = spark.createDataFrame([PAYMENT, PAYMENT], RAW_SCHEMA).withColumns(
        {"file_path": F.lit("a.csv"), "line_no": F.lit(1), "ingestion_date": F.current_date()}
    )
    lines = lines.withColumn(txn.ARRIVED, F.current_timestamp())
    keyed = txn.keyed_batch(lines, txn.ARRIVED)
    latest = txn.last_to_arrive(txn.surviving_lines_of_files(txn.with_violations(keyed)))
    assert "sha2" not in latest._jdf.queryExecution().executedPlan().toString()
    assert [r.transaction_id for r in txn.keyed_and_scored(latest).collect()] == [keyed.first().transaction_id]


def test_gathered_rows_are_written_as_they_lie(spark, scratch):
    rows = spark.range(0, 100, 1, 2).withColumn("day", F.lit(1))
    tables.append(rows, f"{scratch}/gathered", "day", gathered=True)
    tables.append(rows, f"{scratch}/other", "day")
    assert len(spark.read.parquet(f"{scratch}/gathered").inputFiles()) == 2
    assert len(spark.read.parquet(f"{scratch}/other").inputFiles()) == 1


@pytest.mark.parametrize(("rows_together", "shuffled"), [(2, False), (3, True)])
def test_bronze_gathers_only_lines_that_lie_apart(spark, scratch, monkeypatch, rows_together, shuffled):
    path = "/in/paysim_transactions_20240301.csv"
    lines = spark.createDataFrame([(path, n, *PAYMENT) for n in (1, 2)], LINE_SCHEMA).coalesce(1)
    landing = Landing(spark.createDataFrame([(path, path[4:], 100, 1)], LISTING_SCHEMA), lines)
    monkeypatch.setattr(tables, "ROWS_TOGETHER", rows_together, raising=False)
    hint, hints = type(lines).hint, []
    monkeypatch.setattr(type(lines), "hint", lambda frame, *what: hints.append(what) or hint(frame, *what))
    wh = tables.Warehouse(scratch)
    jobs.ingest_bronze(spark, landing, wh)
    assert tables.read_table(spark, wh.path(tables.BRONZE)).count() == 2
    assert (("rebalance", "ingestion_date") in hints) == shuffled


def test_an_upsert_looks_for_earlier_rows_without_whole_keys(spark, scratch):
    lines = spark.createDataFrame([PAYMENT], RAW_SCHEMA).withColumns(
        {"source_file": F.lit("a.csv"), "ingestion_date": F.lit("2024-03-01").cast("date")}
    )
    wh = tables.Warehouse(scratch)
    with mock.patch.object(tables, "briefly_stored", wraps=tables.briefly_stored) as kept:
        for day in (1, 2):
            jobs.upsert_silver(spark, wh, lines, datetime.datetime(2024, 4, day), finish=txn.keyed_and_scored)
    assert "transaction_id" not in kept.call_args_list[1].args[0].columns
    assert tables.read_table(spark, wh.path(tables.SILVER)).count() == 1


def test_upserted_payments_are_stored_without_their_keys(spark, scratch):
    lines = spark.createDataFrame([PAYMENT], RAW_SCHEMA).withColumns(
        {"source_file": F.lit("a.csv"), "ingestion_date": F.lit("2024-03-01").cast("date")}
    )
    wh = tables.Warehouse(scratch)
    with mock.patch.object(tables, "briefly_stored", wraps=tables.briefly_stored) as kept:
        for day in (1, 2):
            jobs.upsert_silver(spark, wh, lines, datetime.datetime(2024, 4, day), finish=txn.keyed_and_scored)
    assert "transaction_id" not in kept.call_args_list[0].args[0].columns
    silver = tables.read_table(spark, wh.path(tables.SILVER)).collect()
    assert [r.silver_processing_timestamp.day for r in silver] == [2]
