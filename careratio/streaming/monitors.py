"""Streaming metrics for monitoring the correction feed and the model service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careratio.commentary import replies
from careratio.commentary.models import CALLS_PER_MINUTE
from careratio.config import DEFAULT_SETTINGS, Settings
from careratio.functions import cells
from careratio.operators import quality
from careratio.operators.corrections import UPSERT
from careratio.schemas import RATIO, to_ddl
from careratio.sources.batches import UpsertTable
from careratio.sources.scratch import checkpoint
from careratio.streaming.job import StreamJob, create_batch_writer, deduplicate_events

_MINUTE_MICROS = 60 * 10**6
_DAY_MICROS = 24 * 60 * _MINUTE_MICROS


def _period_start_micros(timestamp: Column, period_micros: int) -> Column:
    """Return the start of the UTC period in epoch microseconds, regardless of session time zone."""
    return F.unix_micros(timestamp) - F.pmod(
        F.unix_micros(timestamp), F.lit(period_micros)
    )


def _create_period_count_job(
    events: DataFrame,
    id_column: str,
    period: Column,
    predicates: dict[str, Column],
    target: str,
    **flags: Column,
) -> StreamJob:
    """Count distinct events matching each predicate per period, and derive `flags` from the counts."""
    evaluated = events.select(
        period,
        id_column,
        *(predicate.alias(name) for name, predicate in predicates.items()),
    )
    key, key_type = evaluated.dtypes[0]
    schema = {
        key: key_type,
        **dict.fromkeys(predicates, "bigint"),
        **dict.fromkeys(flags, "boolean"),
    }
    table = UpsertTable(events.sparkSession, f"{target}/table", to_ddl(schema), [key])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = checkpoint(
            batch_df.groupBy(key).agg(
                *(F.count_if(name).alias(name) for name in predicates)
            )
        )
        previous_counts = (
            table.read(before=batch_id)
            .drop(*flags)
            .join(batch_counts, key, "left_semi")
        )
        totals = (
            previous_counts.union(batch_counts)
            .groupBy(key)
            .agg(*(F.sum(name).alias(name) for name in predicates))
        )
        table.write(totals.withColumns(flags), batch_id)

    return StreamJob(
        create_batch_writer(
            deduplicate_events(evaluated, [id_column]), target, process_batch
        ),
        table.read,
    )


def feed_quality(
    feed: DataFrame, target: str, settings: Settings = DEFAULT_SETTINGS
) -> StreamJob:
    """Count corrections, those over a day late and those failing each check, per UTC issue date.

    A delete carries only its key, so non-key columns are validated only for upserts.
    """
    day_start_micros = _period_start_micros(
        F.coalesce("issued_at", "received_at"), _DAY_MICROS
    )
    issue_day = F.date_from_unix_date(
        (day_start_micros / _DAY_MICROS).cast("int")
    ).alias("issue_day")
    is_upsert = F.col("change_type") == UPSERT
    predicates = {
        "corrections": F.lit(True),
        "late_rows": F.unix_micros("received_at") - F.unix_micros("issued_at")
        > _DAY_MICROS,
        "bad_id_rows": quality.bad_facility_id(),
        "unexpected_measure_rows": quality.unexpected_measure(settings),
        "invalid_state_rows": is_upsert & quality.invalid_state(settings),
        "out_of_range_rows": is_upsert & quality.ratio_out_of_range(settings),
        "negative_discharge_rows": is_upsert & quality.negative_discharges(),
        "unscored_rows": is_upsert & ~cells.is_number(RATIO),
    }
    return _create_period_count_job(
        feed, "correction_id", issue_day, predicates, target
    )


def model_usage(
    reply_log: DataFrame, target: str, call_limit: int = CALLS_PER_MINUTE
) -> StreamJob:
    """Count calls, failures and unlabelled replies per minute, and flag minutes over the limit."""
    minute = F.timestamp_micros(
        _period_start_micros(F.col("replied_at"), _MINUTE_MICROS)
    )
    status = replies.reply_status("reply_text")
    predicates = {
        "calls": F.lit(True),
        "failed_calls": status == replies.FAILED,
        "unlabelled_calls": status == replies.UNLABELLED,
    }
    over_limit = F.col("calls") > call_limit
    return _create_period_count_job(
        reply_log,
        "reply_id",
        minute.alias("minute_start"),
        predicates,
        target,
        over_limit=over_limit,
    )
