"""Kafka options, counted deliveries and the feed's command line, without a broker or a database."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from delayline import feed
from delayline.plans.publish import publish_with_report
from delayline.session import new_workspace
from delayline.sources.tables import read_facts
from delayline.sources.topic import  KafkaTopic

RETAINED = {0: (5, 90), 1: (0, 40), 2: (0, 0)}


@pytest.fixture
def topic(monkeypatch):
    monkeypatch.setattr(KafkaTopic, "bounds", lambda self, spark: RETAINED)
    return KafkaTopic("broker:9092", "feed", {"kafka.security.protocol": "SSL"})


def offsets(options: dict, name: str) -> dict:
    return {int(p): o for p, o in json.loads(options[name])["feed"].items()}


def test_streams_name_every_partition(topic):
    assert topic.stream_options(None)["startingOffsets"] == "earliest"
    options = topic.stream_options(None, {1: 7}, 1000)
    assert offsets(options, "startingOffsets") == {0: -2, 1: 7, 2: -2}
    assert (options["subscribe"], options["maxOffsetsPerTrigger"], options["kafka.security.protocol"]) == ("feed", "1000", "SSL")
    assert offsets(topic.stream_options(None, {"0": 3, 9: 1}), "startingOffsets") == {0: -2, 1: -2, 2: -2}  # expired, gone


@pytest.mark.parametrize("start, end, first, last", [
    (10, 50, {0: 10, 1: 10, 2: 0}, {0: 50, 1: 40, 2: 0}), ({1: 7}, None, {0: 5, 1: 7, 2: 0}, {0: 90, 1: 40, 2: 0}),
    (None, {0: 20}, {0: 5, 1: 0, 2: 0}, {0: 20, 1: 40, 2: 0}), (95, 99, {0: 90, 1: 40, 2: 0}, {0: 90, 1: 40, 2: 0}),
    (50, 20, {0: 50, 1: 40, 2: 0}, {0: 50, 1: 40, 2: 0})])
def test_replays_read_only_their_range(topic, start, end, first, last):
    options = topic.batch_options(None, start, end)
    assert (offsets(options, "startingOffsets"), offsets(options, "endingOffsets")) == (first, last)


def test_report_counts_the_rows_that_were_sent(spark, odd_dir, monkeypatch):
    workspace, sent = new_workspace(spark, "sent"), []
    facts = read_facts(spark, odd_dir)
    # A source that gives other rows each time it is read.
    shifting = facts.where(F.rand() < 0.5)

    def send(self, messages):
        for _ in range(2):  # the first attempt fails half-way and is made again
            sent[:] = messages.collect()

    monkeypatch.setattr(KafkaTopic, "append", send)
    publish_with_report(shifting, KafkaTopic("broker:9092", "feed"), workspace)
    report = spark.read.parquet(f"{workspace}/delivery_report").first()
    assert (report["topic"], report["messages"], report["bytes"]) == ("feed", len(sent), sum(len(m["value"]) for m in sent))


def test_follow_keeps_running_at_its_interval(spark, monkeypatch):
    seen = {}
    monkeypatch.setattr(feed, "ingest_topic", lambda spark, topic, table, checkpoint, **options: seen.update(options, topic=topic, checkpoint=checkpoint))
    feed.follow(spark, feed.parser().parse_args(["follow", "--servers", "b:1", "--topic", "t", "--url", "jdbc:x", "--checkpoint", "c",
                                                 "--interval", "10 seconds", "--kafka-option", "kafka.security.protocol=SSL"]))
    assert seen == {"available_now": False, "max_per_trigger": None, "processing_time": "10 seconds", "checkpoint": "c",
                    "topic": KafkaTopic("b:1", "t", {"kafka.security.protocol": "SSL"})}
