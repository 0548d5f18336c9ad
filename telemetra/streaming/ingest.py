"""Streaming ingest: the batch ingest applied to every micro-batch of the topic.

The stream keeps its own checkpoint, so after a stop it resumes at the first micro-batch that
was not committed.  Each micro-batch is written with its batch id as a partition that the write
replaces, so a micro-batch re-run after a failure (even one stopped half-way through its writes)
replaces its earlier output rather than adding to it.  If the reading store still fails after
its retries the micro-batch fails, and the stream stops without committing it; the document
store is best-effort.  Empty micro-batches write nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.families import FAMILIES
from telemetra.plans.ingest import run_batch, stored_counts
from telemetra.plans.ledger import Ledger
from telemetra.plans.sinks import FolderSink

log = logging.getLogger(__name__)


def stream_job(checkpoint: str) -> str:
    """The job name of a stream: its checkpoint tells it apart and stays the same over restarts."""
    return "stream-" + hashlib.md5(checkpoint.encode()).hexdigest()[:16]


def batch_handler(readings_sink, documents_sink, now: dt.datetime | None, staging_root: str | None, job: str,
                  attempts: int = 3, delay: float = 2.0, ledger: Ledger | None = None):
    """The foreachBatch function: ingest one micro-batch and log rows stored per family.

    Without `now`, each micro-batch takes the time at which it starts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        report = run_batch(batch, readings_sink, documents_sink, now, int(batch_id), staging_root, attempts, delay, job,
                           ledger, int(batch_id))
        log.info("micro-batch %d stored %s", batch_id,
                 ", ".join(f"{f.code}={report[f.table]['rows']}" for f in FAMILIES))

    return handle


def start_ingest_stream(messages: DataFrame, store: str, checkpoint: str, now: dt.datetime | None = None,
                        trigger: dict | None = None, readings_sink=None, documents_sink=None):
    """Start the streaming ingest of `messages` (a streaming DataFrame of the topic)."""
    job = stream_job(checkpoint)
    handler = batch_handler(readings_sink or FolderSink(store), documents_sink or FolderSink(store), now, f"{store}/_staging", job,
                            ledger=Ledger(store, job))
    writer = messages.writeStream.queryName(job).foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_ingest_stream(messages: DataFrame, store: str, checkpoint: str | None = None,
                      now: dt.datetime | None = None) -> DataFrame:
    """Run the stream until the available messages are ingested; returns the rows per target it has stored."""
    checkpoint = checkpoint or f"{store}/_checkpoint"
    q = start_ingest_stream(messages, store, checkpoint, now)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return stored_counts(FolderSink(store), stream_job(checkpoint))


def batch_counts(store: str, job: str) -> DataFrame:
    """Rows that a stream has stored per micro-batch and family, from the reading tables."""
    counts = SparkSession.active().createDataFrame([], "batch_id long, family string, rows long")
    for f in FAMILIES:
        if (rows := FolderSink(store).read(f.table, job)) is not None:
            counts = counts.union(rows.groupBy(F.col("batch_id").cast("long")).count().select("batch_id", F.lit(f.code), "count"))
    return counts
