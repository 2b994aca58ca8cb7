"""A fake chat client for tests. It runs in Python workers, so it logs calls to a file."""

import json
import time


class LoggingClient:
    """Logs each call and returns a canned reply, or raises `TimeoutError` for state XX."""

    def __init__(self, log_path):
        self.log = log_path

    def __call__(self, messages, **options):
        with open(self.log, "a", encoding="utf-8") as file:
            file.write(
                json.dumps({"at": time.time(), "messages": messages, **options}) + "\n"
            )
        if "State: XX" in messages[-1]["content"]:
            raise TimeoutError("too slow")
        return "Insight: Above the nation.\nRecommendation: Call patients."


def read_logged_calls(log_path):
    return [
        json.loads(line) for line in log_path.read_text(encoding="utf-8").splitlines()
    ]
