"""Sources: the message envelope, batch and stream readers, position stores."""

from flowetl.sources.messages import (
    ENVELOPE,
    distinct_messages,
    kafka_stream_options,
    read_messages,
    read_table,
    stream_messages,
)

__all__ = [
    "ENVELOPE",
    "distinct_messages",
    "kafka_stream_options",
    "read_messages",
    "read_table",
    "stream_messages",
]
