"""Retries with exponential backoff for model calls and job stages."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

T = TypeVar("T")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings: maximum attempts, backoff delays and retryable exception types."""

    attempts: int
    first_wait: float = 2.0
    longest_wait: float = 10.0
    on: tuple[type[Exception], ...] = (ConnectionError, TimeoutError)

    def wait_after(self, attempt: int) -> float:
        """Return the backoff delay in seconds after the given failed attempt (1-based)."""
        return min(self.first_wait * 2 ** (attempt - 1), self.longest_wait)

    def call(self, func: Callable[..., T], *args: object) -> T:
        """Call `func` with retries and return its result, or raise its last exception."""
        for attempt in range(1, self.attempts):
            try:
                return func(*args)
            except self.on as error:
                logging.getLogger("econlake").warning(
                    "attempt %d of %d failed: %s", attempt, self.attempts, error
                )
                time.sleep(self.wait_after(attempt))
        return func(*args)
