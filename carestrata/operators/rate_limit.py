"""Global calls-per-second rate limiting across tasks, without coordination between them."""

from __future__ import annotations

import math
import threading
import time


class TokenBucket:
    """Thread-safe token bucket for one of `num_tasks` tasks that share a limit of `rate` tokens per second.

    Tokens are scheduled at fixed wall-clock times, `1 / rate` apart, and assigned round-robin by `task_index`,
    so calls are evenly spaced across the job, subject to clock skew. A bucket accumulates at most `capacity`
    unused tokens. It starts empty, so neither a new wave of tasks nor a retried task begins with a burst.
    """

    def __init__(
        self, rate: float, task_index: int = 0, num_tasks: int = 1, capacity: int = 0
    ):
        self._period = num_tasks / rate
        self._capacity = capacity
        self._lock = threading.Lock()
        # The wall clock only sets the phase, so later clock adjustments do not release extra tokens.
        self._first_due = (
            time.monotonic() + (task_index / rate - time.time()) % self._period
        )
        self._next = 0

    def take(self) -> None:
        """Block until a token is available, then consume it."""
        with self._lock:
            elapsed_periods = math.ceil(
                (time.monotonic() - self._first_due) / self._period
            )
            token_index = max(self._next, elapsed_periods - self._capacity)
            self._next = token_index + 1
        time.sleep(
            max(self._first_due + token_index * self._period - time.monotonic(), 0)
        )
