"""One made-up landing CSV with every edge case, read with the CSV reader.

The rows below are invented for the test: duplicates, an amount printed as
1.0E7, an unparseable number, a NULL type and label, a lower-case type, a
zero amount, and a valid line sharing its key with an invalid one.
"""

import os

import pytest
from pyspark.sql import functions as F

from payguard.functions.keys import transaction_id
from payguard.operators import quality
from payguard.operators import transactions as txn
from payguard.operators.files import accepted_lines
from payguard.operators.summary import daily_summary
from payguard.sources.landing import list_folders, read_csv_lines

EDGE_FILE = """step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud
1,PAYMENT,100.0,C1,500.0,400.0,M1,0.0,0.0,0,0
1,PAYMENT,100.0,C1,500.0,400.0,M1,0.0,0.0,0,0
1,TRANSFER,10000000.0,C2,10000000.0,0.0,C9,0.0,10000000.0,1,1
2,CASH_OUT,200000.0,C3,200000.0,0.0,C9,0.0,200000.0,0,0
2,DEBIT,abc,C1,50.0,50.0,M2,0.0,0.0,0,0
3,,10.0,C4,20.0,10.0,M2,0.0,0.0,,0
3,HACK,-5.0,,-1.0,0.0,M3,0.0,0.0,0,0
3,HACK,-5.0,,-1.0,0.0,M3,0.0,0.0,0,0
4,payment,7.0,C5,7.0,0.0,M3,0.0,0.0,0,0
4,CASH_IN,0.0,C5,0.0,0.0,M3,0.0,0.0,0,0
5,PAYMENT,30.0,C6,90.0,60.0,M4,0.0,0.0,0,0
5,PAYMENT,30.0,C6,90.0,-60.0,M4,0.0,0.0,0,0
"""


@pytest.fixture
def edge_batch(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "paysim_transactions_20240131.csv"), "w") as handle:
        handle.write(EDGE_FILE)
    with open(os.path.join(folder, "notes.txt"), "w") as handle:
        handle.write("not a data file\n")
    listing = list_folders(spark, [folder])
    lines = read_csv_lines(spark, [r.file_path for r in listing.collect() if r.file_name.endswith(".csv")])
    return txn.with_violations(txn.keyed_batch(accepted_lines(lines, listing)))


def test_line_numbers_follow_the_file(edge_batch):
    numbers = sorted(r.line_no for r in edge_batch.collect())
    assert numbers == list(range(1, 13))


def test_quarantine_collapses_and_sorts_reasons(edge_batch):
    rows = {(r.step, r.type, r.amount): r.validation_reason for r in txn.quarantine_rows(edge_batch).collect()}
    assert rows == {
        (3, "HACK", -5.0): "INVALID_AMOUNT,INVALID_TRANSACTION_TYPE,MISSING_REQUIRED_FIELDS,NEGATIVE_OR_INVALID_BALANCE",
        (4, "payment", 7.0): "INVALID_TRANSACTION_TYPE",
        (4, "CASH_IN", 0.0): "INVALID_AMOUNT",
        (5, "PAYMENT", 30.0): "NEGATIVE_OR_INVALID_BALANCE",
    }


def test_metrics_and_gate(spark, edge_batch):
    counts = quality.validation_counts(edge_batch, txn.quarantine_rows(edge_batch)).first()
    assert (counts.total_records, counts.invalid_records, counts.valid_records) == (12, 4, 8)
    assert counts.failure_rate == pytest.approx(1 / 3)
    metrics = spark.createDataFrame(
        [("r1", 12, 8, 4, counts.failure_rate, None, "silver", None)],
        "pipeline_run_id string, total_records long, valid_records long, invalid_records long, "
        "failure_rate double, aggregated_records long, metric_type string, created_timestamp timestamp",
    ).withColumn("created_timestamp", F.current_timestamp())
    assert quality.quality_gate(metrics, 0.05, spark).first().passed is False
    assert quality.quality_gate(metrics, 0.5, spark).first().passed is True


def test_silver_rows_and_scores(edge_batch):
    silver = {r.transaction_id: r for r in txn.refine(edge_batch).collect()}
    assert len(silver) == 5
    top = silver["c3469f6ff487f2e44f3b83229ec02ec8a1fd6e0c44001b31f3cda1de786ce0af"]
    assert top.risk_score == 15
    scores = sorted((r.step, r.transaction_type, r.risk_score) for r in silver.values())
    assert scores == [
        (1, "PAYMENT", 0),
        (1, "TRANSFER", 15),
        (2, "CASH_OUT", 4),
        (2, "DEBIT", 0),
        (3, None, None),
    ]


def test_gold_row(edge_batch):
    gold = daily_summary(txn.refine(edge_batch)).first()
    assert (gold.total_transactions, gold.unique_senders, gold.unique_receivers) == (5, 4, 3)
    assert (gold.total_frauds, gold.total_flagged_frauds, gold.fraud_rate) == (1, 1, 0.2)
    assert gold.total_transaction_value == pytest.approx(10_200_110.0)
    assert gold.fraud_amount == pytest.approx(10_000_000.0)
    assert gold.avg_fraud_amount == pytest.approx(2_000_000.0)
    assert (gold.high_value_txns, gold.full_depletion_events, gold.cash_out_count, gold.transfer_count) == (1, 2, 1, 1)
    assert gold.avg_risk_score == pytest.approx(4.75)
    assert gold.max_risk_score == 15
    assert gold.year_month == "2024_01"


def test_key_text_matches_java_doubles(spark):
    row = spark.createDataFrame(
        [(1, "TRANSFER", 1.0e7, "C2", "C9")], "step int, type string, amount double, nameOrig string, nameDest string"
    ).select(transaction_id().alias("k")).first()
    assert row.k == "c3469f6ff487f2e44f3b83229ec02ec8a1fd6e0c44001b31f3cda1de786ce0af"
