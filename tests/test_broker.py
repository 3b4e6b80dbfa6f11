"""Tests for publishing to a Kafka topic and consuming it through the medallion layers."""

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.support import broker
from tests.support.archives import NOON, sample, write_archive
from voltlake.functions.clock import time_literal
from voltlake.plans.ingest.publishing import telemetry_publish
from voltlake.plans.medallion.streams import gold_minute_fact_stream
from voltlake.sources.broker import Topic, from_kafka_records, to_kafka_records


@pytest.fixture
def address(spark, tmp_path, monkeypatch):
    cloudpickle.register_pickle_by_value(broker)
    spark.dataSource.register(broker.FakeKafkaDataSource)
    monkeypatch.setattr(
        "voltlake.sources.broker.CONNECTOR", broker.FakeKafkaDataSource.name()
    )
    return f"kafka://broker.invalid:9092/telemetry?folder={tmp_path}"


def test_parses_servers_topic_and_options_from_url():
    options = Topic.at(
        "kafka://a.invalid:1,b.invalid:2/grid?kafka.client.id=x"
    ).read_options(64)
    assert options["kafka.bootstrap.servers"] == "a.invalid:1,b.invalid:2"
    assert (options["subscribe"], options["kafka.client.id"]) == ("grid", "x")
    assert (options["startingOffsets"], options["minPartitions"]) == ("latest", "64")
    with pytest.raises(ValueError, match="not of the form"):
        Topic.at("a.invalid:9092")


def test_messages_round_trip_through_kafka_records(spark):
    messages = [(2**40, '{"fault_indicator": "prüfung"}'), (None, "{}"), (7, None)]
    produced_df = to_kafka_records(
        spark.createDataFrame(messages, "device_id bigint, payload string")
    )
    received_at = time_literal(NOON).cast("timestamp")
    consumed_df = produced_df.withColumns(
        {"partition": F.lit(2), "offset": F.lit(9), "timestamp": received_at}
    )
    assert from_kafka_records(consumed_df).collect() == [
        (2, 9, NOON, *message) for message in messages
    ]


def test_republished_samples_are_counted_once_in_gold_layer(
    spark, tmp_path, warehouse, address
):
    samples = [
        sample(1, 0),
        sample(2, 5, current_a=400.0),
        sample(3, 10, voltage_v=None),
    ]
    archive = write_archive(tmp_path, sensor_samples=samples)
    for _ in range(2):
        telemetry_publish(spark, archive, warehouse.root, topic=address)
    facts_df = gold_minute_fact_stream(spark, f"{address}&startingOffsets=earliest")
    assert facts_df.collect() == [(202403021200, NOON, 69.0, 3, None, None, 2)]
