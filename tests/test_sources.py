import datetime as dt
import os
import tempfile

from millrace import jobs
from millrace.sources import catalog, files
from millrace.sources.lake import Lake
from tests.conftest import assert_same_rows


def test_export_csv_round_trip(spark, odd, duck_odd):
    out = jobs.export_csv(spark, odd)
    assert_same_rows(out, duck_odd, "SELECT * FROM customers")
    exact = out.exceptAll(spark.read.parquet(f"{odd}/customers.parquet"))
    assert exact.count() == 0


def test_export_csv_awkward_text(spark):
    # Made-up rows for the test: quotes, commas, line breaks, padding, empty text and NULL.
    rows = [(1, 'say "hi", then\nleave', "  padded  "), (2, "", None), (3, None, "é ü 漢字"), (4, "\\back\\slash", '""')]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    files.export_csv(df, path)
    back = files.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "id,a,b"


def test_ingest_json_reads_declared_schema(spark):
    # Made-up landed files for the test; one record lacks keys, one has blank text.
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{root}/landing/payments/20241002")
    with open(f"{root}/landing/payments/20241002/a.json", "w") as fh:
        fh.write('{"transaction_id":"t1","amount":"  1.50 ","transaction_timestamp":"2024-10-02T01:02:03.456789Z"}\n')
        fh.write('{"transaction_id":"t2","amount":"","customer_id":7}\n')
    schema = "transaction_id string, customer_id bigint, amount string, transaction_timestamp timestamp"
    out = files.ingest_json(spark, root, spark.createDataFrame([], schema).schema)
    got = sorted(out.collect())
    assert [r.landing_file for r in got] == ["landing/payments/20241002/a.json"] * 2
    assert got[0].amount == "  1.50 " and got[1].amount == "" and got[1].customer_id == 7
    assert got[0].transaction_timestamp.microsecond == 456789
    assert got[0].customer_id is None


def test_load_frames_continues_after_failure(spark, sf0001):
    lake = Lake.scratch(spark, "load_test")
    a = spark.read.parquet(f"{sf0001}/merchants.parquet")
    frames = {"first": a, "bad name!": a, "second": a.limit(3)}
    rows = {r.table_name: (r.status, r.record_count) for r in catalog.load_frames(lake, frames).collect()}
    n = a.count()
    assert rows == {"first": ("success", n), "bad name!": ("failed", None), "second": ("success", 3)}
    assert lake.table("first").exceptAll(a).count() == 0


def test_insert_values(spark):
    """Made-up rows: escaped quotes and backslashes, commas, brackets and line breaks in text, the text NULL, and nulls."""
    lake = Lake.scratch(spark, "literal_test")
    schema = spark.createDataFrame([], "id bigint, name string, day date, price double, ok boolean").schema
    rows = [
        "(1, 'it\\'s', '2024-01-31', 2.5, true)", "(2, NULL, NULL, 1e-05, false)", "(3,'', null,-1,TRUE)",
        "(4, 'NULL', '2024-02-29', NULL, NULL)", "(5, 'a, (b)\n\\\\', NULL, 0, false)", f"(6, '{'x' * 100_000}', NULL, 0, false)",
    ]
    got = sorted(catalog.insert_values(lake, "lit", spark.createDataFrame([(x,) for x in rows], "literals string"), schema).collect())
    assert [tuple(x) for x in got] == [
        (1, "it's", dt.date(2024, 1, 31), 2.5, True), (2, None, None, 1e-05, False), (3, "", None, -1.0, True),
        (4, "NULL", dt.date(2024, 2, 29), None, None), (5, "a, (b)\n\\", None, 0.0, False), (6, "x" * 100_000, None, 0.0, False),
    ]


def test_replaced_partitions_are_named_by_their_values(spark):
    lake = Lake.scratch(spark)
    rows = [(1, "a b/c%41", 1), (2, "01", 2), (3, None, None)]
    df = spark.createDataFrame(rows, "n int, part string, day int")
    lake.create_empty("named", df.schema, partition_by=("part", "day"))
    written = lake.overwrite_partitions(df, "named")
    assert sorted(map(tuple, written), key=str) == sorted([row[1:] for row in rows], key=str)
    assert lake.overwrite_partitions(df.where("n > 3"), "named") == []
    assert sorted(map(tuple, lake.table("named").collect())) == rows
