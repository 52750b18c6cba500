"""Rows that don't fit are reported, not dropped; how Kafka topics are subscribed."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from rigflow.sources.log_csv import read_log_csv
from rigflow.streaming.telemetry import kafka_records


@pytest.fixture()
def converted(spark, tmp_path):
    """Two converted logs; in one, a row is narrower and a row is wider than the header."""
    texts = {"good-1": "DEPTH,TIME\n1,2025-04-01T00:00:00Z\n", "bad-1": "SPP,DEPTH,ROP\n5,2,7\n6,3\n7,4,8,9\n"}
    for key, text in texts.items():
        folder = tmp_path / "csv" / f"log={key}"
        folder.mkdir(parents=True)
        (folder / "part-0.txt").write_text(text)
    spark.createDataFrame([(f"/t/{k}.xml", 1, k) for k in texts], "path string, log_no int, log_key string") \
        .write.parquet(str(tmp_path / "manifest"))
    return str(tmp_path)


def test_rows_of_the_wrong_width_raise(spark, converted):
    with pytest.raises(PySparkException, match="as many cells as its header in /t/bad-1.xml"):
        read_log_csv(spark, converted).collect()


def test_rows_of_the_wrong_width_are_flagged(spark, converted):
    rows = read_log_csv(spark, converted, ["DEPTH", "ROP"], strict=False).collect()
    assert sorted(tuple(r) for r in rows if "bad" in r.path) == [
        ("/t/bad-1.xml", 1, 1, 2.0, 7.0, True), ("/t/bad-1.xml", 1, 2, 3.0, None, False),
        ("/t/bad-1.xml", 1, 3, 4.0, 8.0, False)]
    assert [tuple(r) for r in rows if "good" in r.path] == [("/t/good-1.xml", 1, 1, 1.0, None, True)]


class _Reader:
    """Stands in for a session's stream reader and keeps the options it is given."""

    def __init__(self):
        self.options, self.readStream = {}, self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.options


def test_kafka_subscription_options():
    common = {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "startingOffsets": "earliest"}
    assert kafka_records(_Reader(), "broker:9092", pattern=r"rigfeed\..*") == common | {"subscribePattern": r"rigfeed\..*"}
    assert kafka_records(_Reader(), "broker:9092", ["a", "b"], maxOffsetsPerTrigger="10") == common | {
        "subscribe": "a,b", "maxOffsetsPerTrigger": "10"}
