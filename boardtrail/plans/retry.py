"""Retry policy for failed operations."""

import time
from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of attempts and the fixed delay between them."""

    attempts: int = 3
    pause_seconds: float = 600

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("A job needs at least one attempt")

    def turns(self, first: int = 1) -> Iterator[int]:
        """Yield attempt numbers starting at ``first``, sleeping for ``pause_seconds`` before each retry."""
        yield first
        for attempt in range(first + 1, first + self.attempts):
            time.sleep(self.pause_seconds)
            yield attempt


NO_RETRY = RetryPolicy(attempts=1)
