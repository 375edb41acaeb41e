"""Corrections leave the layers as if the right lines had been loaded at once. All payments are made up."""

import datetime

import pytest
from pyspark.sql import functions as F

from payguard.operators.summary import daily_summary
from payguard.operators.transactions import quarantine_rows
from payguard.plans import corrections, jobs
from payguard.plans.layers import Landing
from payguard.schemas import GOLD_COLUMNS, LINE_SCHEMA, LISTING_SCHEMA, QUARANTINE_COLUMNS, SILVER_COLUMNS
from payguard.sources import keydates, tables
from payguard.sources.tables import Warehouse
from tests.test_recovery import Stopped, line

START = datetime.datetime(2024, 4, 1, tzinfo=datetime.UTC)
RUNS = [jobs.RunContext(f"run-{i}", START + datetime.timedelta(days=i)) for i in range(9)]
#: The second file's first version supersedes a line of the first file, rejects another and brings a key of its own.
FIRST = {"20240301": [line(1, "C1"), line(2, "C2"), line(3, "C3")], "20240302": [line(1, "C1"), line(2, "C2", -1.0), line(4, "C4")]}
FIRST["20240302"].append((2, "PAYMENT", 10.0, "C2", -5.0, 90.0, "M1", 0.0, 0.0, 0, 0))
SECOND = FIRST | {"20240302": [line(5, "C5"), line(3, "C3", kind="HACK"), (3, "PAYMENT", 10.0, "C3", 1.0, -9.0, "M1", 0.0, 0.0, 0, 0)]}


def landing(spark, days, rewritten=0) -> Landing:
    names = {d: f"/in/paysim_transactions_{d}.csv" for d in days}
    listing = [(p, p[4:], 100, 1000 + rewritten * (d == "20240302")) for d, p in names.items()]
    lines = [(names[d], n, *values) for d in days for n, values in enumerate(days[d], 1)]
    return Landing(spark.createDataFrame(listing, LISTING_SCHEMA), spark.createDataFrame(lines, LINE_SCHEMA))


def rows(table, columns) -> list:
    return sorted(map(repr, table.select(*columns).collect()))


def check_layers(spark, wh, source) -> None:
    """Silver, gold and quarantine equal a fresh computation over the current lines."""
    stored = {n: tables.read_table(spark, wh.path(n)) for n in (tables.SILVER, tables.GOLD, tables.QUARANTINE)}
    fresh = source.silver()
    assert rows(stored[tables.SILVER], SILVER_COLUMNS) == rows(fresh, SILVER_COLUMNS)
    assert rows(stored[tables.GOLD], GOLD_COLUMNS) == rows(daily_summary(fresh), GOLD_COLUMNS)
    assert rows(stored[tables.QUARANTINE], QUARANTINE_COLUMNS) == rows(quarantine_rows(source.validated_batch()), QUARANTINE_COLUMNS)


def stopping_after(monkeypatch, writes: int) -> None:
    """End the process after so many more writes."""
    left = {"writes": writes}

    def ending(write):
        def stopping(*args, **kwargs):
            write(*args, **kwargs)
            left["writes"] -= 1
            if left["writes"] == 0:
                raise Stopped

        return stopping

    for name in ("append", "replace_partitions"):
        monkeypatch.setattr(tables, name, ending(getattr(tables, name)))


@pytest.mark.parametrize("stops", [(), (2, 4, 7)])
def test_a_rewritten_file_is_restated(spark, scratch, stops):
    wh = Warehouse(scratch)
    old, new = landing(spark, FIRST), landing(spark, SECOND, rewritten=5)
    jobs.run_daily(spark, old, wh, threshold=1.0, ctx=RUNS[0])
    check_layers(spark, wh, old)
    for number, writes in enumerate(stops, 1):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
            stopping_after(patch, writes)
            corrections.restate_changed_files(spark, new, wh, RUNS[number])
    assert corrections.restate_changed_files(spark, new, wh, RUNS[5])["restated_files"] == 1
    check_layers(spark, wh, new)
    tracked = tables.read_table(spark, wh.path(tables.TRACKER)).filter("file_name LIKE '%0302.csv'").first()
    assert (tracked.modification_time, tracked.row_count, tracked.status) == (1005, 3, "SUCCESS")
    audit = tables.read_table(spark, wh.path(tables.AUDIT)).filter("layer = 'bronze' AND run_id = 'run-5'")
    assert audit.count() == 1
    assert corrections.restate_changed_files(spark, new, wh, RUNS[6])["restated_files"] == 0
    assert jobs.refine_silver(spark, wh, RUNS[7])["empty"]


@pytest.mark.parametrize("stop", [0, 2, 3])
def test_misspelt_types_leave_the_quarantine(spark, scratch, stop):
    days = {
        "20240301": [line(1, "C1", kind=" payment "), line(2, "C2", kind="HACK"), line(3, "C3", kind="Cash_Out")],
        "20240302": [line(1, "C1", kind="Payment"), line(4, "C4", -1.0, "payment"), line(5, "C5"), line(3, "C3", kind="CASH_OUT")],
        "20240303": [(6, "debit", 10.0, "C6", 1.0, 1.0, "M1", 0.0, 0.0, 0, 0), (6, "DEBIT", 10.0, "C6", -1.0, 1.0, "M1", 0.0, 0.0, 0, 0)],
    }
    wh = Warehouse(scratch)
    jobs.run_daily(spark, landing(spark, days), wh, threshold=1.0, ctx=RUNS[0])
    if stop:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
            stopping_after(patch, stop - 1)
            corrections.release_quarantine(spark, wh, RUNS[1])
    corrections.release_quarantine(spark, wh, RUNS[2])
    silver = tables.read_table(spark, wh.path(tables.SILVER)).collect()
    assert sorted((r.sender_id, r.transaction_type, r.source_file[-6:-4]) for r in silver) == [
        ("C1", "PAYMENT", "02"), ("C3", "CASH_OUT", "01"), ("C5", "PAYMENT", "02")
    ]
    held = tables.read_table(spark, wh.path(tables.QUARANTINE)).collect()
    assert sorted((r.nameOrig, r.type) for r in held) == [("C2", "HACK"), ("C4", "payment"), ("C6", "DEBIT"), ("C6", "debit")]
    assert corrections.release_quarantine(spark, wh, RUNS[3])["released"] == 0


def test_looking_up_keys_shuffles_neither_silver_nor_the_index(spark, scratch):
    wh = Warehouse(scratch)
    jobs.upsert_silver(spark, wh, landing(spark, FIRST).silver(), START)
    keys = spark.range(100).select(F.col("id").cast("string").alias("transaction_id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with keydates._bucketed(spark, *keydates._folder(spark, wh)) as name:
            plan = keydates.rows_of(spark, name, keys)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
