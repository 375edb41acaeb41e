"""Failed writes, files that cannot be read and new columns leave the right tables."""

import os

import pytest
from pyspark.sql import functions as F

from payguard.plans import jobs
from payguard.plans.layers import CsvLanding, Landing
from payguard.schemas import LINE_SCHEMA, LISTING_SCHEMA, RAW_COLUMNS
from payguard.sources import tables
from payguard.sources.tables import Warehouse


def line(step, sender, amount=10.0, kind="PAYMENT"):
    """A made-up payment; the same step, sender and amount give the same key."""
    return (step, kind, amount, sender, 100.0, 90.0, "M1", 0.0, 0.0, 0, 0)


#: Made-up deliveries by day. C1 and C3 come again later, and C3's first day is left without rows.
DAYS = {
    "20240301": [line(1, "C9", kind="HACK")],
    "20240302": [line(1, "C1"), line(2, "C2"), line(2, "C2")],
    "20240303": [line(3, "C3")],
    "20240304": [line(1, "C1"), line(3, "C3"), line(4, "C4"), line(5, "C5", -1.0)],
    "20240305": [line(2, "C2", kind="HACK"), line(6, "C6")],
}


def landing(spark, days) -> Landing:
    names = {d: f"/in/paysim_transactions_{d}.csv" for d in days}
    listing = [(p, os.path.basename(p), 100, 1000 + i) for i, p in enumerate(names.values())]
    lines = [(names[d], n, *values) for d in days for n, values in enumerate(DAYS[d], 1)]
    return Landing(spark.createDataFrame(listing, LISTING_SCHEMA), spark.createDataFrame(lines, LINE_SCHEMA))


def test_a_failed_overwrite_keeps_the_old_rows(spark, scratch):
    path = scratch + "/table"
    tables.overwrite(spark.range(3), path)
    with pytest.raises(Exception, match="no such luck"):
        tables.overwrite(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("no such luck")))), path)
    assert tables.read_table(spark, path).count() == 3
    tables.overwrite(spark.range(5), path)
    assert tables.read_table(spark, path).count() == 5


class Stopped(BaseException):
    """Ends a run as a killed process would: no handler of the library sees it."""


def contents(spark, wh) -> dict:
    """What each layer holds, without the stamps and names of runs."""
    found = {}
    for name in (tables.BRONZE, tables.QUARANTINE, tables.SILVER, tables.GOLD, tables.TRACKER, tables.METRICS):
        table = tables.read_table(spark, wh.path(name))
        kept = [c for c in table.columns if not c.endswith("timestamp") and c != "pipeline_run_id"]
        found[name] = sorted(map(repr, table.select(*sorted(kept)).collect()))
    return found


def test_a_daily_run_stopped_after_any_write_ends_up_the_same(spark, scratch, monkeypatch):
    first, all_days = landing(spark, list(DAYS)[:3]), landing(spark, list(DAYS))
    straight, stopped = Warehouse(scratch + "/straight"), Warehouse(scratch + "/stopped")
    for wh in (straight, stopped):
        jobs.run_daily(spark, first, wh, threshold=1.0)
    jobs.run_daily(spark, all_days, straight, threshold=1.0)

    writes = {"left": 0}

    def ending(write):
        def stopping(*args, **kwargs):
            write(*args, **kwargs)
            writes["left"] -= 1
            if writes["left"] == 0:
                raise Stopped

        return stopping

    for name in ("append", "replace_partitions"):
        monkeypatch.setattr(tables, name, ending(getattr(tables, name)))
    # Each attempt gets one write further than the one before, until one reaches the end.
    for attempt in range(1, 40):
        writes["left"] = attempt
        try:
            jobs.run_daily(spark, all_days, stopped, threshold=1.0)
            break
        except Stopped:
            pass
    assert attempt > 5
    assert contents(spark, stopped) == contents(spark, straight)


def write_csv(folder, day) -> str:
    path = os.path.join(folder, f"paysim_transactions_{day}.csv")
    with open(path, "w") as file:
        file.writelines(",".join(map(str, row)) + "\n" for row in [RAW_COLUMNS, *DAYS[day]])
    return path


def test_an_unreadable_file_fails_alone_and_loads_once_repaired(spark, scratch):
    for day in DAYS:
        write_csv(scratch, day)
    # A checksum file that does not fit makes reading fail, as a damaged disk would.
    checksum = os.path.join(scratch, ".paysim_transactions_20240303.csv.crc")
    with open(checksum, "wb") as file:
        file.write(b"crc\0\0\0\2\0" + b"\1\2\3\4")
    wh = Warehouse(scratch + "/wh")
    source = CsvLanding(spark, ("file://" + scratch,))
    jobs.ingest_bronze(spark, source, wh)
    tracker = {r.file_name[-12:-4]: (r.status, r.row_count) for r in tables.read_table(spark, wh.path(tables.TRACKER)).collect()}
    assert tracker == {d: ("FAILED", 0) if d == "20240303" else ("SUCCESS", len(DAYS[d])) for d in DAYS}
    failed = tables.read_table(spark, wh.path(tables.AUDIT)).filter("status = 'FAILED'").collect()
    assert len(failed) == 1 and "hecksum" in failed[0].error_message
    os.rename(checksum, checksum + ".old")
    jobs.ingest_bronze(spark, source, wh)
    assert tables.read_table(spark, wh.path(tables.BRONZE)).count() == sum(map(len, DAYS.values()))


def test_new_columns_reach_silver_and_quarantine(spark, scratch):
    wh = Warehouse(scratch)
    jobs.ingest_bronze(spark, landing(spark, ["20240302"]), wh)
    jobs.refine_silver(spark, wh)
    stamp = F.current_timestamp()
    newer = landing(spark, ["20240304"]).accepted_batch()
    newer = newer.withColumns({"ingestion_timestamp": stamp, "processing_timestamp": stamp, "channel": F.lit("app")})
    tables.append(newer, wh.path(tables.BRONZE), "ingestion_date")
    jobs.refine_silver(spark, wh)
    silver = {r.sender_id: r.channel for r in tables.read_table(spark, wh.path(tables.SILVER)).collect()}
    assert silver == {"C1": "app", "C2": None, "C3": "app", "C4": "app"}
    assert [r.channel for r in tables.read_table(spark, wh.path(tables.QUARANTINE)).collect()] == ["app"]


def test_a_new_column_may_have_any_name(spark, scratch):
    wh = Warehouse(scratch)
    stamp = F.current_timestamp()
    newer = landing(spark, ["20240304"]).accepted_batch()
    newer = newer.withColumns({"ingestion_timestamp": stamp, "processing_timestamp": stamp})
    names = ["whole", "arrived", "violations", "batch", "file_path"]
    tables.append(newer.withColumns({n: F.lit(n) for n in names}), wh.path(tables.BRONZE), "ingestion_date")
    jobs.refine_silver(spark, wh)
    for layer in (tables.SILVER, tables.QUARANTINE):
        assert {tuple(r) for r in tables.read_table(spark, wh.path(layer)).select(*names).collect()} == {tuple(names)}


def test_every_line_is_accounted_for_once(spark):
    from payguard.operators.analytics import line_accounting

    source = landing(spark, list(DAYS))
    rows = {r.file_path[-12:-4]: tuple(r)[2:] for r in line_accounting(source.lines, source.listing).collect()}
    # delivered, not loaded, invalid, rejected, superseded, in silver
    assert rows == {
        "20240301": (1, 0, 1, 0, 0, 0),
        "20240302": (3, 0, 0, 0, 2, 1),
        "20240303": (1, 0, 0, 0, 1, 0),
        "20240304": (4, 0, 1, 0, 0, 3),
        "20240305": (2, 0, 1, 0, 0, 1),
    }
