"""The history of silver tells what daily runs leave behind them. All payments are made up."""

import datetime

import pytest

from payguard.operators import analytics, history
from payguard.operators import transactions as txn
from payguard.operators.summary import daily_summary
from payguard.plans import corrections, jobs
from payguard.plans.layers import Landing
from payguard.schemas import GOLD_COLUMNS, LINE_SCHEMA, LISTING_SCHEMA, SILVER_COLUMNS
from payguard.sources import tables
from payguard.sources.tables import Warehouse
from tests.test_corrections import RUNS, rows
from tests.test_recovery import line

NAN = float("nan")
#: By day of delivery, then by date of the file. Later runs move keys to other dates, also to earlier ones.
DELIVERIES = {
    1: {"20240302": [line(1, "C1"), line(2, "C2"), (3, "TRANSFER", 0.1, "C3", 1.0, 0.0, "C9", 0.0, 0.0, 1, 0)]},
    2: {
        "20240301": [line(1, "C1"), (4, "TRANSFER", NAN, "C4", 1.0, 0.0, "C9", 0.0, 0.0, 1, 0)],
        "20240303": [line(2, "C2"), line(5, "C5", -1.0)],
    },
    4: {"20240304": [(3, "TRANSFER", 0.1, "C3", 1.0, 0.0, "C9", 0.0, 0.0, 1, 0), (4, "TRANSFER", NAN, "C4", 1.0, 0.0, "C9", 0.0, 0.0, 1, 0), line(1, "C1")]},
}


def delivered(spark, days) -> Landing:
    files = [(day, date, DELIVERIES[day][date]) for day in days for date in DELIVERIES[day]]
    path = "/in/paysim_transactions_{}.csv".format
    listing = [(path(date), path(date)[4:], 9, day * history.DAY_MILLIS + day) for day, date, _ in files]
    lines = [(path(date), n, *values) for _, date, own in files for n, values in enumerate(own, 1)]
    return Landing(spark.createDataFrame(listing, LISTING_SCHEMA), spark.createDataFrame(lines, LINE_SCHEMA))


def test_history_equals_the_runs_one_by_one_and_silver_can_be_put_back(spark, scratch):
    wh, landing = Warehouse(scratch), delivered(spark, DELIVERIES)
    versions = history.silver_history(history.with_delivery_day(landing.validated_batch(), landing.listing))
    versions = tables.checkpointed(versions)
    day = {n: datetime.date(1970, 1, 1 + n) for n in range(6)}
    states, figures = {}, {}
    for number, run in enumerate(DELIVERIES):
        jobs.upsert_silver(spark, wh, delivered(spark, [run]).silver(), RUNS[number].run_ts)
        jobs.refresh_gold(spark, wh, RUNS[number])
        silver = tables.read_table(spark, wh.path(tables.SILVER))
        states[run] = rows(silver, SILVER_COLUMNS)
        figures[run] = {r.ingestion_date: r for r in daily_summary(silver).collect()}
        assert rows(history.silver_as_of(versions, day[run]), SILVER_COLUMNS) == states[run]
    assert rows(history.silver_as_of(versions, day[3]), SILVER_COLUMNS) == states[2]
    assert history.silver_as_of(versions, day[0]).isEmpty()

    latest = {}
    for r in sorted(history.gold_revisions(versions).collect(), key=lambda r: r.run_date):
        gold = figures[r.run_date.day - 1].get(r.ingestion_date)
        told = (gold.total_transactions, gold.total_frauds, gold.fraud_amount) if gold else (0, 0, 0.0)
        assert repr((r.transactions, r.frauds, r.fraud_amount)) == repr(told)
        assert r.transactions - r.transactions_change == latest.get(r.ingestion_date, 0)
        latest[r.ingestion_date] = r.transactions
    assert {d: n for d, n in latest.items() if n} == {d: r.total_transactions for d, r in figures[4].items()}

    assert corrections.restore_silver(spark, wh, history.silver_as_of(versions, day[2]), RUNS[5])["restored_keys"] == 3
    silver = tables.read_table(spark, wh.path(tables.SILVER))
    assert rows(silver, SILVER_COLUMNS) == states[2]
    assert rows(tables.read_table(spark, wh.path(tables.GOLD)), GOLD_COLUMNS) == rows(daily_summary(silver), GOLD_COLUMNS)
    assert corrections.restore_silver(spark, wh, history.silver_as_of(versions, day[2]), RUNS[6])["restored_keys"] == 0


@pytest.mark.parametrize(
    "payments, found",
    [
        ([(1, 150_000.0, "A"), (24, 50_000.01, "B")], [(24, 2, 2, 200_000.01)]),
        ([(1, 150_000.0, "A"), (25, 50_000.01, "B")], []),  # a step too far apart
        ([(1, 100_000.0, "A"), (2, 100_000.0, "A")], []),  # the limit itself
        ([(1, 200_000.01, "A"), (2, NAN, "A"), (2, None, "A"), (3, 9.0, "A")], []),  # not small, or unknown
        ([(1, 150_000.0, "A"), (1, 60_000.0, "A"), (50, 150_000.0, "B"), (51, 60_000.0, "C")], [(1, 2, 1, 210_000.0)]),
    ],
)
def test_split_payments(spark, payments, found):
    schema = "sender_id string, transaction_type string, step int, amount double, receiver_id string"
    silver = spark.createDataFrame([("S", "TRANSFER", *p) for p in payments] + [("S", "PAYMENT", 1, 2e5, "M")], schema)
    assert [tuple(r)[1:] for r in analytics.split_payments(silver).collect()] == found
