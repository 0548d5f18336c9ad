"""The sensor topic as a batch or streaming DataFrame of (position, value) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.sources.tables import table_path

MESSAGE_COLUMNS = ["topic_partition", "msg_offset", "topic", "publish_time", "value"]


def read_messages(spark: SparkSession, root: str, name: str = "sensor_messages") -> DataFrame:
    """A stored copy of the topic: topic_partition, msg_offset, topic, publish_time, value."""
    return spark.read.parquet(table_path(root, name))


def read_message_stream(spark: SparkSession, source: str = "parquet", path: str | None = None,
                        options: dict[str, str] | None = None, schema=None) -> DataFrame:
    """The topic as a stream with the same columns as the stored copy.

    `source="kafka"` subscribes with the given options (bootstrap servers, topic, starting
    offsets) and maps Kafka's partition and offset columns; a file source reads Parquet files of
    (topic_partition, msg_offset, topic, publish_time, value) rows from `path`.
    """
    options = dict(options or {})
    if source == "kafka":
        options.setdefault("startingOffsets", "earliest")
        options.setdefault("failOnDataLoss", "true")
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                          "topic", F.col("timestamp").alias("publish_time"), "value")
    reader = spark.readStream.format(source).options(**options)
    if schema is None:
        schema = spark.read.format(source).load(path).schema
    return reader.schema(schema).load(path)
