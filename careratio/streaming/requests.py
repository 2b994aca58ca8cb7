"""Match streaming commentary requests with model replies."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.commentary import replies
from careratio.operators.joins import join_lookup
from careratio.operators.sizing import checkpoint_and_measure
from careratio.sources.batches import SortedLog, UpsertTable
from careratio.sources.skipping import compute_covering_ranges, build_range_predicate
from careratio.streaming.job import StreamJob, create_batch_writer

_OUTCOME_SCHEMA = (
    "request_id bigint, outcome string, reply_id bigint, wait_seconds double"
)


def request_outcomes(
    request_log: DataFrame,
    reply_log: DataFrame,
    target: str,
    timeout: timedelta = timedelta(minutes=5),
) -> StreamJob:
    """Upsert each commentary request's outcome based on its first reply within `timeout`.

    A request is stored as `unanswered` immediately and updated when a reply within the timeout is
    read, regardless of arrival order or delay. A stream-stream outer join would wait for the
    watermark and then drop late replies, so both streams are written to an event log instead. Each
    batch reads only the time ranges around its own events, so a late event adds a range rather
    than widening one.
    """
    spark = request_log.sparkSession
    timeout_micros = timeout // timedelta(microseconds=1)
    events = _union_event_logs(request_log, reply_log)
    event_log = SortedLog(spark, f"{target}/events", events.schema, order="at")
    outcomes = UpsertTable(spark, f"{target}/table", _OUTCOME_SCHEMA, ["request_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = checkpoint_and_measure(batch_df)
        event_log.write(new_events.frame, batch_id)
        # Affected requests are within one timeout of a new event, so their replies are within two.
        time_ranges = compute_covering_ranges(new_events.frame, "at")
        candidates = event_log.read().filter(
            build_range_predicate("at", time_ranges, 2 * timeout_micros)
        )
        candidates = candidates.filter(
            f"reply_id IS NOT NULL OR {build_range_predicate('at', time_ranges, timeout_micros)}"
        )
        affected_ids = new_events.bounding(
            new_events.frame.select("request_id").distinct()
        )
        related_events = join_lookup(
            candidates, affected_ids, ["request_id"], "left_semi"
        )
        outcomes.write(_match_replies(related_events, timeout_micros), batch_id)

    return StreamJob(create_batch_writer(events, target, process_batch), outcomes.read)


def _union_event_logs(request_log: DataFrame, reply_log: DataFrame) -> DataFrame:
    """Union both logs, with event times in epoch microseconds. Requests have a null `reply_id`."""
    request_events = request_log.filter(F.col("insight_condition").isNotNull()).select(
        "request_id", F.unix_micros("requested_at").alias("at")
    )
    reply_events = reply_log.filter(F.col("request_id").isNotNull()).select(
        "request_id",
        F.unix_micros("replied_at").alias("at"),
        "reply_id",
        (replies.reply_status("reply_text") == replies.FAILED).alias("failed"),
    )
    return request_events.unionByName(reply_events, allowMissingColumns=True)


def _match_replies(events: DataFrame, timeout_micros: int) -> DataFrame:
    is_reply = F.col("reply_id").isNotNull()
    request_times = (
        events.filter(~is_reply)
        .groupBy("request_id")
        .agg(F.min("at").alias("asked_at"))
    )
    latency = F.col("at") - F.col("asked_at")
    reply = F.struct(latency.alias("wait"), "reply_id", "failed")
    on_time_reply = F.when(is_reply & latency.between(0, timeout_micros), reply)
    outcome = (
        F.when(F.isnull("first"), "unanswered")
        .when(F.col("first.failed"), "failed")
        .otherwise("answered")
    )
    return (
        join_lookup(
            events, checkpoint_and_measure(request_times), ["request_id"], "inner"
        )
        .groupBy("request_id")
        .agg(F.min(on_time_reply).alias("first"))
        .select(
            "request_id",
            outcome.alias("outcome"),
            "first.reply_id",
            (F.col("first.wait") / 10**6).alias("wait_seconds"),
        )
    )
