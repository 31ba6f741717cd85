"""Readers and writers of sockets and topics, whose servers no test has: a
stand-in records the format and options that a real session would get."""

from types import SimpleNamespace

import pytest

from cinder.sources import streams


class Recorder:
    """Takes any chain of format and option calls; ``load`` and ``save`` end it."""

    def __init__(self):
        self.asked = {}

    def format(self, name):
        self.asked["format"] = name
        return self

    def option(self, name, value):
        self.asked[name] = value
        return self

    def load(self):
        return self.asked

    save = load


KAFKA = {"format": "kafka", "kafka.bootstrap.servers": "broker:9092"}


@pytest.mark.parametrize("read,args,expected", [
    (streams.socket_stream, ("host", 9999),
     {"format": "socket", "host": "host", "port": 9999, "includeTimestamp": True}),
    (streams.topic_stream, ("broker:9092", "orders"),
     {**KAFKA, "subscribe": "orders", "startingOffsets": "latest"}),
    (streams.topic_stream, ("broker:9092", "orders", "earliest"),
     {**KAFKA, "subscribe": "orders", "startingOffsets": "earliest"}),
    (streams.topic_scan, ("broker:9092", "orders"),
     {**KAFKA, "subscribe": "orders", "startingOffsets": "earliest", "endingOffsets": "latest"}),
])
def test_reader_options(read, args, expected):
    session = SimpleNamespace(read=Recorder(), readStream=Recorder())
    assert read(session, *args) == expected
    streaming = read is not streams.topic_scan
    assert bool(session.readStream.asked) == streaming and bool(session.read.asked) != streaming


@pytest.mark.parametrize("topic,expected", [("orders", {**KAFKA, "topic": "orders"}), (None, KAFKA)])
def test_writer_options(topic, expected):
    rows = SimpleNamespace(write=Recorder())
    streams.topic_write(rows, "broker:9092", topic)
    assert rows.write.asked == expected
