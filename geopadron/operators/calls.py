"""Calling a geocoding service from a task: in turn with the other workers, under a deadline, and not in an outage."""

from __future__ import annotations

import logging
import math
import multiprocessing
import signal
import time
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from multiprocessing.connection import Connection

log = logging.getLogger(__name__)

DEFAULT_PROVIDER = "alfa"
TIMEOUT_SECONDS = 10.0

GeocodeFn = Callable[[str], tuple[float, float] | None]


@dataclass(frozen=True)
class Provider:
    """A geocoding service and its limits: calls allowed at once, the least time between two, and the most for one."""

    name: str = DEFAULT_PROVIDER
    workers: int = 1
    delay_seconds: float = 0.0
    timeout_seconds: float = TIMEOUT_SECONDS

    def __post_init__(self) -> None:
        if not 0 < self.timeout_seconds < math.inf:
            raise ValueError("the timeout must be a positive number of seconds")


@dataclass(frozen=True)
class CircuitBreakerPolicy:
    """When a worker takes the service to be down.

    After ``errors`` addresses in a row have failed, it pauses and makes one trial call, doubling the pause each
    time. Any answer restores normal work. After ``trials`` failed ones it leaves its other addresses unasked.
    """

    errors: int = 10
    pause_seconds: float = 5.0
    trials: int = 3


class ServiceCaller:
    """One worker's calls to a service.

    The client runs in a child process. A thread that hangs can be neither stopped nor made to drop its connection,
    whereas a process that misses the deadline, or crashes, is simply replaced.
    """

    def __init__(
        self,
        connect: Callable[[Provider], GeocodeFn],
        provider: Provider,
        worker: int,
        retries: int,
        breaker: CircuitBreakerPolicy,
    ):
        self._connect = connect
        self._provider = provider
        self._worker = worker
        self._retries, self._breaker = retries, breaker
        self._client = None
        self._pipe = None
        self._errors_in_a_row = 0

    def answer(self, address: str) -> dict:
        """status, calls, and lat and lon if found. An address that an outage leaves unasked is an error of 0 calls."""
        trial = self._errors_in_a_row - self._breaker.errors
        if trial >= self._breaker.trials:
            return {"status": "error", "calls": 0}
        if trial >= 0:
            time.sleep(self._breaker.pause_seconds * 2**trial)
        allowed = 1 if trial >= 0 else self._retries + 1
        for calls in range(1, allowed + 1):
            reply = self._call(address)
            if isinstance(reply, str):
                log.warning("geocoding call %d failed: %s", calls, reply)
                continue
            (lat, lon), self._errors_in_a_row = reply, 0
            if abs(lat) <= 90 and abs(lon) <= 180:
                return {"status": "found", "calls": calls, "lat": lat, "lon": lon}
            return {"status": "miss", "calls": calls}
        self._errors_in_a_row += 1
        return {"status": "error", "calls": allowed}

    def close(self) -> None:
        """End the client; the next call would start a new one."""
        if self._client is not None:
            self._client.kill()
            self._client.join()
            self._pipe.close()
            self._client = None

    def _call(self, address: str) -> tuple[float, float] | str:
        """The point, which is NaN if the service knows none, or the reason why the call failed."""
        if self._client is None:
            self._pipe, other_end = multiprocessing.Pipe()
            self._client = multiprocessing.get_context("fork").Process(
                target=self._serve, args=[other_end]
            )
            self._client.start()
            other_end.close()
        self._await_turn()
        reason = "the client has crashed"
        with suppress(EOFError, OSError):
            self._pipe.send(address)
            if self._pipe.poll(self._provider.timeout_seconds):
                return self._pipe.recv()
            reason = "no answer in time"
        self.close()
        return reason

    def _await_turn(self) -> None:
        """The clock is cut into slots of one delay, which the workers own in turn, whenever each has started."""
        if (delay := self._provider.delay_seconds) > 0:
            slot = math.floor(time.time() / delay) + 1
            slot += (self._worker - slot) % self._provider.workers
            time.sleep(max(slot * delay - time.time(), 0.0))

    def _serve(self, pipe: Connection) -> None:
        """The client's loop. Its own alarm ends it if it hangs after the task that waited for it was killed."""
        self._pipe.close()
        signal.signal(signal.SIGALRM, signal.SIG_DFL)
        geocode = None
        with suppress(EOFError):
            while True:
                address = pipe.recv()
                signal.alarm(math.ceil(self._provider.timeout_seconds) + 1)
                try:
                    geocode = geocode or self._connect(self._provider)
                    lat, lon = (
                        float("nan" if value is None else value)
                        for value in geocode(address) or (None, None)
                    )
                    reply = lat, lon
                except Exception as error:
                    # The message may quote the address, which is personal data.
                    reply = type(error).__name__
                signal.alarm(0)
                pipe.send(reply)
