"""A failed write leaves the old table in force and doesn't hinder the next one."""

import pytest
from pyspark.sql import functions as F

from claimflow.functions.dates import with_parsed_dates
from claimflow.functions.text import with_packed_keys, with_readable_keys
from claimflow.plans.load import json_object
from claimflow.store import TableStore


def failing(df):
    return df.withColumn("id", F.expr("id + CAST(raise_error('disk gone') AS BIGINT)"))


def test_write_can_be_repeated_after_a_failure(spark, tmp_path):
    store, rows = TableStore(spark, str(tmp_path)), spark.range(5)
    store.replace("t", rows)
    with pytest.raises(Exception, match="disk gone"):
        store.replace("t", failing(spark.range(9)))
    assert store.read("t").count() == 5
    store.replace("t", spark.range(7))
    assert store.read("t").count() == 7
    with pytest.raises(Exception, match="disk gone"):
        store.append("log", failing(rows), batch="1")
    assert store.read_appended("log") is None
    store.append("log", rows, batch="1")
    store.append("log", rows, batch="1")  # a stream may replay a batch
    store.append("log", rows, batch="2")
    assert store.read_appended("log").count() == 10


def test_dates_and_documents_are_read_whole(spark):
    dates = spark.createDataFrame([("2023-04-25",), ("2023-04-25\n",)], "t string")
    assert [r.d is None for r in with_parsed_dates(dates, {"d": "t"}).collect()] == [False, True]
    # Bodies with something behind the object are made up to be damaged.
    bodies = ['{"a": 1}', ' {"a": {"b": [1]}}\n', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", "", None, '{"a":']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = rows.select("i", json_object("body").isNotNull().alias("ok")).orderBy("i").collect()
    assert [r.ok for r in got] == [True, True] + [False] * 7


def test_packed_keys_are_short_and_come_back_as_they_were(spark):
    keys = ["0a1b2c3d-0000-4000-8000-00000000000f", "fedcba98-7654-3210-fedc-ba9876543210", "sixteen letters!", "", None]
    table = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "claim_id string, n int")
    packed = with_packed_keys(table)
    assert [len(r.claim_id) for r in packed.orderBy("n").take(2)] == [16, 16]
    assert [r.claim_id for r in with_readable_keys(packed).orderBy("n").collect()] == keys
