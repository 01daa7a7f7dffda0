"""Streaming forms of the notification rules, with per-key state kept across micro-batches and restarts.

* :func:`arrivals_stream` -- stateless filtering and routing (same code as batch).
* :func:`completeness_updates` -- per (bucket, delivery date) state of each
  object's latest created/deleted event; emits the updated completeness row.
* :func:`debounce_updates` -- per object the created events not yet passed
  by the watermark plus the last accepted time before it; emits a decision
  per open event, so a late event is placed by time.
* :func:`debounce_stream` -- the same without a watermark: events of any age
  are stored, and the objects they touch are settled again.
* :func:`completion_updates` -- per delivery date, the event that first
  completed it (emitted once).
* :func:`refresh_on_complete_stream` -- refreshes the marts in ``foreachBatch``
  for newly completed dates, recording published dates after each refresh.

State per key is bounded by the objects of one delivery date, or by the
events of one object within the watermark's lateness.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from carewatch.operators import arrivals as E
from carewatch.plans.refresh import publish_completed

EVENT_SCHEMA = (
    "id string, version string, detail_type string, source string, account string, time timestamp, "
    "region string, resources array<string>, detail struct<version: string, bucket: struct<name: string>, "
    "object: struct<key: string, size: bigint, etag: string, sequencer: string>, request_id: string, "
    "reason: string>, received_at timestamp"
)


def event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of notification events stored as Parquet below ``source_dir``."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def arrivals_stream(events: DataFrame) -> DataFrame:
    """Filtered, routed arrivals of a streaming (or batch) event DataFrame."""
    return E.filter_arrivals(events)


COMPLETENESS_SCHEMA = (
    "bucket string, load_dt date, all_files_present boolean, files_found bigint, expected_files bigint, "
    "matched array<string>, missing array<string>"
)


def _completeness_row(bucket, load_dt, matched: list[str]) -> dict:
    return {
        "bucket": bucket,
        "load_dt": load_dt,
        "all_files_present": len(matched) == len(E.DATASETS),
        "files_found": len(matched),
        "expected_files": len(E.DATASETS),
        "matched": matched,
        "missing": sorted(set(E.DATASETS) - set(matched)),
    }


def completeness_updates(events: DataFrame) -> DataFrame:
    """Updated completeness row per (bucket, delivery date) touched by a micro-batch (update mode)."""
    ev = E.delivery_events(events).withColumn("_us", F.unix_micros("time"))

    def step(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        objects = E.state_from_json(state.get[0]) if state.exists else {}
        for pdf in pdfs:
            for k, us, i, kind in zip(pdf["key"], pdf["_us"], pdf["id"], pdf["detail_type"]):
                E.fold_event(objects, k, int(us), str(i), kind)
        state.update((E.state_json(objects),))
        yield pd.DataFrame([_completeness_row(key[0], key[1], E.matched_datasets(objects))])

    return ev.groupBy("bucket", "load_dt").applyInPandasWithState(
        step, COMPLETENESS_SCHEMA, "objects string", "update", GroupStateTimeout.NoTimeout
    )


DEBOUNCE_SCHEMA = "bucket string, key string, id string, time timestamp, accepted boolean"


def _settle(open_events: dict, anchor, watermark_us: int, gap_us: int):
    """Decide every open event from ``anchor``; drop those older than the watermark into a new anchor."""
    last = anchor
    decisions, settled_last = [], anchor
    for i, t in sorted(open_events.items(), key=lambda kv: (kv[1], kv[0])):
        ok = last is None or t - last >= gap_us
        if ok:
            last = t
        decisions.append((i, t, ok))
        if t < watermark_us and ok:
            settled_last = t
    remaining = {i: t for i, t in open_events.items() if t >= watermark_us}
    return decisions, remaining, settled_last


def debounce_updates(events: DataFrame, gap_minutes: float = 5, lateness: str = "1 day") -> DataFrame:
    """Per object touched by a micro-batch, the decision for each of its still-open events (update mode).

    Events are placed by time, so a late event can change decisions of later
    events; the latest emitted row per event id is its decision.  Once the
    event-time watermark (``lateness`` behind the newest event) passes an
    event, its decision is final: it leaves the state, which keeps only the
    last accepted time before the watermark and the open events.  Events
    older than the watermark when they arrive are dropped, as in any
    watermarked stream.
    """
    gap_us = int(gap_minutes * 60 * 1_000_000)
    created = (
        events.where(F.col("detail_type") == E.CREATED)
        .select("id", E.bucket_col().alias("bucket"), E.key_col().alias("key"), "time",
                F.unix_micros("time").alias("_us"))
        .withWatermark("time", lateness)
    )

    def step(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        stored = E.state_from_json(state.get[0]) if state.exists else {"anchor": None, "open": {}}
        watermark_us = int(state.getCurrentWatermarkMs()) * 1000
        open_events = stored["open"]
        if not state.hasTimedOut:
            for pdf in pdfs:
                for i, us in zip(pdf["id"], pdf["_us"]):
                    if int(us) >= watermark_us:
                        open_events.setdefault(str(i), int(us))
        decisions, remaining, anchor = _settle(open_events, stored["anchor"], watermark_us, gap_us)
        state.update((E.state_json({"anchor": anchor, "open": remaining}),))
        if remaining:
            state.setTimeoutTimestamp(max(remaining.values()) // 1000 + 1)
        yield pd.DataFrame(
            [{"bucket": key[0], "key": key[1], "id": i, "time": pd.Timestamp(t, unit="us", tz="UTC"), "accepted": ok}
             for i, t, ok in decisions],
            columns=["bucket", "key", "id", "time", "accepted"],
        )

    return created.groupBy("bucket", "key").applyInPandasWithState(
        step, DEBOUNCE_SCHEMA, "state string", "update", GroupStateTimeout.EventTimeTimeout
    )


CREATED_SCHEMA = "id string, bucket string, key string, time timestamp"


def debounce_stream(events: DataFrame, store: str, checkpoint_dir: str, gap_minutes: float = 5, available_now: bool = True) -> StreamingQuery:
    """Keep the accepted arrivals below ``store`` up to date, however late an event comes.

    Every micro-batch adds its events to those stored, then settles the objects
    that it touches again from all their events.  So no event is dropped for
    its age, and a replayed micro-batch changes nothing.  Read the result with
    :func:`accepted_so_far`.
    """
    spark = events.sparkSession

    def settle(batch: DataFrame, batch_id: int) -> None:
        E.unique_created(batch).select("id", "bucket", "key", "time").write.mode("append").parquet(f"{store}/events/batch={batch_id}")
        stored = spark.read.schema(f"{CREATED_SCHEMA}, batch bigint").parquet(f"{store}/events")
        touched = stored.where(F.col("batch") == batch_id).select("bucket", "key").distinct()
        own = E.join_on(stored, touched, ["bucket", "key"])
        once = own.groupBy("id").agg(F.min_by(F.struct("bucket", "key", "time"), "batch").alias("e")).select("id", "e.*")
        accepted = E.accepted_arrivals(once, gap_minutes)
        # Objects are never left without an accepted event, so the newest decision of each tells all about it.
        accepted.write.mode("overwrite").parquet(f"{store}/accepted/batch={batch_id}")

    writer = events.writeStream.foreachBatch(settle).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def accepted_so_far(spark: SparkSession, store: str) -> DataFrame:
    """The accepted arrivals, each object as its last micro-batch settled it."""
    settled = spark.read.schema(f"{CREATED_SCHEMA}, batch bigint").parquet(f"{store}/accepted")
    last = settled.groupBy("bucket", "key").agg(F.max("batch").alias("batch"))
    return E.join_on(settled, last, ["bucket", "key", "batch"]).select("id", "bucket", "key", "time")


TRIGGER_SCHEMA = "bucket string, load_dt date, completed_at timestamp, completed_by string"


def completion_updates(events: DataFrame) -> DataFrame:
    """The completing event of each delivery date, emitted once (events in arrival order per batch)."""
    ev = E.delivery_events(events).withColumn("_us", F.unix_micros("time"))

    def step(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        stored = E.state_from_json(state.get[0]) if state.exists else {"done": False, "objects": {}}
        if stored["done"]:
            return
        objects = stored["objects"]
        batch = pd.concat(list(pdfs)).sort_values(["received_at", "id"], kind="mergesort")
        for k, us, i, kind, received in zip(batch["key"], batch["_us"], batch["id"], batch["detail_type"],
                                            batch["received_at"]):
            E.fold_event(objects, k, int(us), str(i), kind)
            if kind == E.CREATED and len(E.matched_datasets(objects)) == len(E.DATASETS):
                state.update((E.state_json({"done": True, "objects": {}}),))
                yield pd.DataFrame(
                    [{"bucket": key[0], "load_dt": key[1], "completed_at": received, "completed_by": str(i)}]
                )
                return
        state.update((E.state_json({"done": False, "objects": objects}),))

    return ev.groupBy("bucket", "load_dt").applyInPandasWithState(
        step, TRIGGER_SCHEMA, "state string", "append", GroupStateTimeout.NoTimeout
    )


def refresh_on_complete_stream(
    events: DataFrame, raw_root: str, ledger_path: str, checkpoint_dir: str, publisher=None, available_now: bool = True
) -> StreamingQuery:
    """Refresh the marts once per newly completed delivery date, surviving restarts."""
    spark = events.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        publish_completed(spark, raw_root, batch, ledger_path, publisher)

    writer = completion_updates(events).writeStream.outputMode("append").foreachBatch(on_batch)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
