"""Chat client and rate-limited model calls. This is the only Python code run on executors."""

import json
import os
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext

SYSTEM_MESSAGE = (
    "You are a consultant who advises hospitals on their readmission data. Quote the figures you "
    "are given, and keep your advice practical and centred on patients."
)
TEMPERATURE = 0.3
MAX_TOKENS = 300


class ChatClient(Protocol):
    """Interface for clients that send a conversation to a chat model."""

    def __call__(
        self, messages: list[dict[str, str]], temperature: float, max_tokens: int
    ) -> str:
        """Return the model's reply or raise on failure. Each message has `role` and `content`."""


@dataclass(frozen=True)
class HostedClient:
    """HTTP client for any service that implements the `/chat/completions` JSON API.

    The API key is read on each call from the executor environment variable named by
    `key_variable`, so it is never serialized into a query plan, task or row.
    """

    url: str
    model: str
    key_variable: str = "CARERATIO_MODEL_KEY"
    timeout_seconds: float = 60.0

    def __call__(
        self, messages: list[dict[str, str]], temperature: float, max_tokens: int
    ) -> str:
        body = {
            "model": self.model,
            "messages": messages,
            "temperature": temperature,
            "max_tokens": max_tokens,
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        api_key = os.environ.get(self.key_variable, "").strip()
        if api_key:
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except (OSError, ValueError) as error:
            # Redact the API key: a service may echo it in the error, which is saved with the row.
            raise OSError(
                str(error).replace(api_key, "***") if api_key else str(error)
            ) from None


@dataclass(frozen=True)
class SlotRateLimiter:
    """Rate limiter that allows one call every `spacing` seconds across `lanes` tasks.

    Wall-clock time is divided into slots of that length, assigned to tasks round-robin. The limit
    therefore holds without coordination, regardless of when a task starts or is retried.
    """

    make_client: Callable[[], ChatClient]
    lanes: int
    spacing: float

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Call the model for each `prompt` and append `response` and `error_message` columns."""
        client = self.make_client()
        error = None
        for batch in batches:
            responses, errors = [], []
            for prompt in batch.column("prompt").to_pylist():
                # Failures often indicate throttling, so back off for one cycle after an error.
                self._wait(turns_skipped=0 if error is None else 1)
                response, error = _call_model(client, prompt)
                responses.append(response)
                errors.append(error)
            response_batch = batch.append_column(
                "response", pa.array(responses, pa.string())
            )
            yield response_batch.append_column(
                "error_message", pa.array(errors, pa.string())
            )

    def _wait(self, turns_skipped: int) -> None:
        if self.spacing > 0:
            cycle_seconds = self.spacing * self.lanes
            slot_offset = self.spacing * TaskContext.get().partitionId()
            time.sleep(
                (slot_offset - time.time()) % cycle_seconds
                + turns_skipped * cycle_seconds
            )


def _call_model(client: ChatClient, prompt: str) -> tuple[str | None, str | None]:
    """Call the model without retrying and return (reply, error message). Exactly one is None."""
    messages = [
        {"role": "system", "content": SYSTEM_MESSAGE},
        {"role": "user", "content": prompt},
    ]
    try:
        reply = client(messages, temperature=TEMPERATURE, max_tokens=MAX_TOKENS)
    except Exception as error:
        return None, str(error) or type(error).__name__
    return (reply, None) if isinstance(reply, str) else (None, "no reply")
