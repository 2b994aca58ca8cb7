"""Models as DataFrame transformations that add `response` and `error_message` to prompt rows."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from careratio.commentary.calls import ChatClient, HostedClient, SlotRateLimiter
from careratio.functions import cells
from careratio.operators.joins import join_lookup
from careratio.operators.sizing import checkpoint_and_measure

MODEL_URL = "spark.careratio.model.url"
MODEL_NAME = "spark.careratio.model.name"
MODEL_CALLS_PER_MINUTE = "spark.careratio.model.callsPerMinute"

CALLS_PER_MINUTE = 30

_SLOW_CALL_SECONDS = 8


class Model(Protocol):
    """Interface for generating responses to a DataFrame of prompts."""

    def answer(self, prompts_df: DataFrame) -> DataFrame:
        """Add `response` and `error_message`, preserving all input rows."""


@dataclass(frozen=True)
class ChatModel:
    """Model that calls a chat client once per row from `lanes` tasks sharing one rate limit.

    `make_client` runs once per task. `calls_per_minute=None` disables rate limiting. Every Spark
    action on the result repeats the calls, so materialize it before reuse.
    """

    make_client: Callable[[], ChatClient]
    calls_per_minute: float | None = CALLS_PER_MINUTE
    lanes: int | None = None

    def answer(self, prompts_df: DataFrame) -> DataFrame:
        """Call the model for each prompt. A failed call nulls only that row's response."""
        interval_seconds = (
            0.0 if self.calls_per_minute is None else 60 / self.calls_per_minute
        )
        parallelism = prompts_df.sparkSession.sparkContext.defaultParallelism
        # Once the rate limit is saturated, more partitions would only increase each task's wait.
        num_partitions = self.lanes or (
            min(parallelism, ceil(_SLOW_CALL_SECONDS / interval_seconds))
            if interval_seconds
            else parallelism
        )
        schema = StructType(list(prompts_df.schema))
        schema.add("response", StringType()).add("error_message", StringType())
        return prompts_df.repartition(num_partitions).mapInArrow(
            SlotRateLimiter(self.make_client, num_partitions, interval_seconds), schema
        )


def configured_model(spark: SparkSession) -> ChatModel | None:
    """Return the hosted model set in the Spark config, or None if there is none."""
    url = spark.conf.get(MODEL_URL, None)
    if url is None:
        return None
    calls_per_minute = float(
        spark.conf.get(MODEL_CALLS_PER_MINUTE, str(CALLS_PER_MINUTE))
    )
    return ChatModel(
        partial(HostedClient, url, spark.conf.get(MODEL_NAME)), calls_per_minute
    )


@dataclass(frozen=True)
class RecordedModel:
    """Model that replays the latest logged reply, using the `subject` columns as join keys."""

    log: DataFrame
    subject: tuple[str, ...]

    @classmethod
    def of_batch_calls(cls, log_df: DataFrame) -> "RecordedModel":
        """Create a model that replays batch calls, keyed by facility and condition."""
        batch_calls_df = log_df.filter(F.isnull("request_id"))
        typed_df = batch_calls_df.withColumn(
            "facility_id", cells.parse_identifier("facility_id")
        )
        return cls(typed_df, ("facility_id", "condition_name"))

    @classmethod
    def of_requests(cls, log_df: DataFrame) -> "RecordedModel":
        """Create a model that replays interactive calls, keyed by dashboard request ID."""
        return cls(log_df, ("request_id",))

    def answer(self, prompts_df: DataFrame) -> DataFrame:
        """Look up logged replies. Unmatched rows get a null `response` and `error_message`."""
        return self.with_last_reply(prompts_df).drop("reply_id")

    def with_last_reply(self, df: DataFrame) -> DataFrame:
        """Add the latest `reply_id`, `response` and `error_message` for each join key.

        The log is filtered to the keys in `df` before aggregation.
        """
        checkpointed = checkpoint_and_measure(df)
        distinct_keys = checkpointed.bounding(
            checkpointed.frame.select(*self.subject).distinct()
        )
        matched_df = join_lookup(self.log, distinct_keys, self.subject, "left_semi")
        latest_df = matched_df.groupBy(*self.subject).agg(
            F.max("reply_id").alias("reply_id"),
            F.max_by("reply_text", "reply_id").alias("response"),
            F.max_by("error_message", "reply_id").alias("error_message"),
        )
        return join_lookup(
            checkpointed.frame, checkpoint_and_measure(latest_df), self.subject
        )
