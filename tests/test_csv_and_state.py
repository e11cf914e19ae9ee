"""CSV line parsing, file round trips and the current-state merge table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.sources import csv_files
from txnrisk.sources.tables import current_transactions
from txnrisk.streaming.state_table import CurrentStateTable, LatestScores

HEADER = "," + ",".join(schema.EXPORT_COLUMNS)
GOOD = ('7,2020-12-01 10:00:00,4000123412341234,"fraud_Say ""hi"", ok",shopping_net,12.50,Ana,Lee,F,'
        '"1 Main St, Apt 2",Town,TX,75080,30.1,-90.2,1200,"Nurse, adult",1980-02-03,abc123,1606816800,'
        '30.2,-90.1,1')


def lines_frame(spark, lines, file_name="f.csv"):
    rows = [(i + 1, file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_inferred_types_merge_all_values_of_a_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ',small,big,number,day,moment,flag,mixed,empty,"quoted, name"\n'
        '1,5,5,1,2020-01-02,2020-01-02 03:04:05,true,7,,"one, ""two"""\n')
    (tmp_path / "b.csv").write_text(
        ',small,big,number,day,moment,flag,mixed,empty,"quoted, name"\n'
        '2,,3000000000,1.5E-3,,2020-01-03 00:00:00,FALSE,N/A,,"12"\n')
    df = csv_files.scan_csv(spark, str(tmp_path), view="scanned")
    assert df.dtypes == [("row_id", "int"), ("small", "int"), ("big", "bigint"), ("number", "double"), ("day", "date"),
                         ("moment", "timestamp_ntz"), ("flag", "boolean"), ("mixed", "string"), ("empty", "string"),
                         ("quoted, name", "string")]
    first, second = spark.table("scanned").orderBy("row_id").collect()
    assert first["day"] == dt.date(2020, 1, 2) and first["quoted, name"] == 'one, "two"' and first["empty"] is None
    assert second["small"] is None and second["big"] == 3_000_000_000 and second["number"] == 0.0015


def test_transaction_export_round_trip(spark, tmp_path):
    rows = [(1, dt.datetime(2020, 1, 2, 3, 4, 5), 4000, 'Quote "x", comma', "SHOPPING_NET ", 0.1 + 0.2,
             "Zoë", "O'Brien", "F", "  lead and trail  ", "C", "TX", 123, 1.0 / 3, -2.5, None, "J",
             dt.date(1970, 1, 1), "t", 1, None, None, None, dt.datetime(2020, 1, 3))]
    ddl = ", ".join(f"`{c}` {schema.EXPORT_TYPES.get(c, 'bigint')}" for c in schema.CARD_TXN_COLUMNS[:-1])
    df = spark.createDataFrame(rows, ddl + ", ingested_at timestamp")
    path = str(tmp_path / "export")
    csv_files.write_transactions_csv(df, path)
    back = csv_files.read_transactions_csv(spark, path).collect()[0]
    src = df.collect()[0]
    assert back["row_id"] == 1
    for c in schema.EXPORT_COLUMNS:
        assert back[c] == src[c], c
    with pytest.raises(Exception):
        csv_files.write_transactions_csv(df, path)


def test_score_table_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame([(0.1 + 0.2, 1, 1 / 3), (5.0, 0, 1e-300), (7.25, 0, 0.0)],
                               "amt double, is_fraud int, score double")
    path = str(tmp_path / "scores")
    csv_files.write_score_table(df, path)
    assert sorted(csv_files.read_score_table(spark, path).collect()) == sorted(df.collect())


def log_rows():
    t0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    def v(tid, fraud, amt, hours):
        return (tid, amt, fraud, t0 + dt.timedelta(hours=hours))
    return [v(1, 0, 10.0, 0), v(1, 1, 10.0, 5), v(1, 1, 10.0, 5), v(2, 0, 30.0, 1), v(2, 0, 25.0, 9),
            v(3, None, 5.0, 2)]


def test_state_table_merge_is_idempotent_and_order_free(spark, tmp_path):
    df = spark.createDataFrame(log_rows(), "txn_id long, amt double, is_fraud int, ingested_at timestamp")
    expected = sorted(current_transactions(df, df.columns).collect())
    late, early = df.filter(F.hour("ingested_at") >= 5), df.filter(F.hour("ingested_at") < 5)
    table = CurrentStateTable(spark, str(tmp_path / "state"))
    table.merge(late)
    table.merge(early)        # older versions arrive after newer ones
    table.merge(late)         # and a batch is replayed
    assert sorted(table.read().select(*df.columns).collect()) == expected
    table.compact()
    assert spark.read.parquet(f"{table.path}/{table._generation()}").count() == len(expected)
    table.merge(early)
    assert sorted(table.read().select(*df.columns).collect()) == expected


def test_latest_scores_count_every_delivery_once(spark, tmp_path):
    day = lambda n: dt.datetime(2020, 1, n, tzinfo=dt.timezone.utc)
    first = [(1, "a", 0.5, day(1)), (1, "a", 0.5, day(1)), (1, "b", 0.1, day(2)), (2, "a", 0.7, day(3))]
    second = [(1, "a", 0.9, day(5)), (2, "a", None, day(6)), (3, "a", 0.2, day(7))]
    deliver = lambda rows: spark.createDataFrame(rows, "txn_id long, model_id string, score double, scored_at timestamp")
    table = LatestScores(spark, str(tmp_path / "scores"))
    table.merge(deliver(second), F.lit("2"))
    table.merge(deliver(first), F.lit("1"))    # an older delivery comes later
    table.merge(deliver(second), F.lit("2"))   # and one comes twice
    expected = {(1, "a", 0.9, 3), (1, "b", 0.1, 1), (2, "a", None, 2), (3, "a", 0.2, 1)}
    read = lambda: [tuple(r) for r in table.read().select("txn_id", "model_id", "score", "n_rows").collect()]
    assert len(read()) == 4 and set(read()) == expected
    table.state.compact()
    table.merge(deliver(first), F.lit("1"))
    assert len(read()) == 4 and set(read()) == expected
