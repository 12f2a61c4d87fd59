"""Completion tracking and retries for job steps."""

import logging
import time
from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from keywharf import files
from keywharf.operators.counting import InvalidRowsError

log = logging.getLogger(__name__)

Result = TypeVar("Result")

MAX_RETRIES = 2
WAIT_TIMEOUT_SECONDS = 600.0
POLL_INTERVAL_SECONDS = 30.0


def with_retries(step: Callable[[], Result], retries: int = MAX_RETRIES) -> Result:
    """Run a step, retrying up to ``retries`` times. ``InvalidRowsError`` is deterministic, so it is not retried."""
    for attempt in range(1, retries + 1):
        try:
            return step()
        except InvalidRowsError:
            raise
        except Exception:
            log.warning("attempt %d of %d failed", attempt, retries + 1, exc_info=True)
    return step()


class ProgressTracker:
    """Track a job's completed steps with marker files in a directory visible to reruns and other jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def is_done(self, step_name: str) -> bool:
        """Return whether a step has completed."""
        return files.exists(self._spark, self._marker(step_name))

    def once(self, step_name: str, step: Callable[[], Any]) -> Any:
        """Run a step unless it has already completed, and return its result, which must be JSON-serializable."""
        if not self.is_done(step_name):
            files.write_marker(self._spark, self._marker(step_name), step())
        return self.result(step_name)

    def result(self, step_name: str) -> Any:
        """Return the saved result of a completed step."""
        return files.read_marker(self._spark, self._marker(step_name))

    def wait_for(
        self,
        step_name: str,
        timeout_seconds: float = WAIT_TIMEOUT_SECONDS,
        poll_seconds: float = POLL_INTERVAL_SECONDS,
    ) -> Any:
        """Poll until another job completes a step, and return its result. Raise ``TimeoutError`` on timeout."""
        deadline = time.monotonic() + timeout_seconds
        while not self.is_done(step_name):
            remaining = deadline - time.monotonic()
            if remaining <= 0:
                raise TimeoutError(
                    f"{step_name} did not finish within {timeout_seconds:g} seconds"
                )
            time.sleep(min(poll_seconds, remaining))
        return self.result(step_name)

    def _marker(self, step_name: str) -> str:
        return f"{self._folder}/{step_name}.json"
