"""A fake Spark Kafka connector that stores each single-partition topic in a local file."""

import pickle
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


class FakeKafkaDataSource(DataSource):
    """Data source with the Kafka connector's columns. Topics are stored in the ``folder`` option's path."""

    def schema(self):
        return (
            "value binary, headers array<struct<key: string, value: binary>>, "
            "partition int, offset bigint, timestamp timestamp"
        )

    def writer(self, schema, overwrite):
        return _Producer(Path(self.options["folder"], self.options["topic"]))

    def simpleStreamReader(self, schema):
        topic = Path(self.options["folder"], self.options["subscribe"])
        return _Consumer(topic, self.options["startingOffsets"])


class _Producer(DataSourceWriter):
    def __init__(self, topic):
        self.topic = topic

    def write(self, records):
        commit_message = WriterCommitMessage()
        commit_message.records = [
            (row.value, [tuple(header) for header in row.headers]) for row in records
        ]
        return commit_message

    def commit(self, messages):
        new_records = [record for message in messages for record in message.records]
        self.topic.write_bytes(pickle.dumps(_read_records(self.topic) + new_records))


class _Consumer(SimpleDataSourceStreamReader):
    def __init__(self, topic, start):
        self.topic, self.start = topic, start

    def initialOffset(self):
        return {
            "next": {"earliest": 0, "latest": len(_read_records(self.topic))}[
                self.start
            ]
        }

    def read(self, start):
        end = {"next": len(_read_records(self.topic))}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        records = _read_records(self.topic)
        now = datetime.now(UTC)
        return iter(
            [
                (*records[offset], 0, offset, now)
                for offset in range(start["next"], end["next"])
            ]
        )


def _read_records(topic):
    return pickle.loads(topic.read_bytes()) if topic.exists() else []
