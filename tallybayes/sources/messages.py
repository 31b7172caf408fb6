"""Newswire message streams.

A message is identified by ``(partition, offset)`` and carries ``doc_ref``,
an optional desk ``label``, a prose ``body`` (null for a tombstone),
``event_time`` (when the story was filed) and ``publish_time`` (when it was
appended to the stream).  Producers retry (same content, new offset) and
revise (longer text, later event time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_SCHEMA = ("partition int, offset bigint, doc_ref string, label string, body string, "
                  "event_time timestamp, publish_time timestamp")


def latest_revisions(messages: DataFrame) -> DataFrame:
    """The latest version of every document reference; tombstoned references are removed.

    Latest means the greatest ``event_time``, then ``publish_time``, then
    ``partition``, then ``offset``; it does not depend on the order or
    batching in which messages arrive.  Returns ``doc_ref, label, body,
    event_time, partition, offset``.  The maximum is combined map-side, so a
    reference with very many messages reaches the reducer once per task.
    """
    version = F.struct("event_time", "publish_time", "partition", "offset", "label", "body")
    latest = messages.groupBy("doc_ref").agg(F.max(version).alias("v"))
    return (latest.where(F.col("v.body").isNotNull())
            .select("doc_ref", "v.label", "v.body", "v.event_time", "v.partition", "v.offset"))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per group of copies (equal doc_ref, event_time, label and body; nulls equal).

    Keeps the copy published first (then smallest partition, then offset)
    and counts the group: ``doc_ref, event_time, label, body, partition,
    offset, n_copies``.  The body is hashed for grouping; its full value is
    still compared, as part of the key, so distinct bodies never merge.
    """
    first = F.struct("publish_time", "partition", "offset")
    groups = messages.groupBy("doc_ref", "event_time", "label", "body").agg(
        F.min(first).alias("first"), F.count(F.lit(1)).alias("n_copies"))
    return groups.select("doc_ref", "event_time", "label", "body",
                         F.col("first.partition").alias("partition"),
                         F.col("first.offset").alias("offset"), "n_copies")


def late_messages(messages: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Messages published more than ``threshold_seconds`` after filing, with the delay.

    ``partition, offset, doc_ref, delay_seconds`` (whole seconds, rounded down).
    """
    delay_us = F.unix_micros("publish_time") - F.unix_micros("event_time")
    return (messages.where(delay_us > F.lit(threshold_seconds * 1_000_000))
            .select("partition", "offset", "doc_ref",
                    F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds")))
