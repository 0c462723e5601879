"""Writing framed messages or dead letters to a Kafka topic.

Needs the spark-sql-kafka connector on the classpath. Kafka writes are
at-least-once; readers deduplicate on log position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send ``key`` and ``value`` of every row to ``topic``."""
    messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
