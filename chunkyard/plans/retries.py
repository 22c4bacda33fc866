"""Retry failed jobs after a fixed delay, so that a brief outage does not exhaust all attempts."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

log = logging.getLogger(__name__)

RETRIES = 1
PAUSE_SECONDS = 5.0

Result = TypeVar("Result")


def run_with_retries(
    job: Callable[[], Result], retries: int = RETRIES, pause: float = PAUSE_SECONDS
) -> Result:
    """Return the result of ``job``, retrying up to ``retries`` times before raising its error."""
    if retries < 0:
        raise ValueError(
            f"the number of retries must not be negative, but is {retries}"
        )
    for _ in range(retries):
        try:
            return job()
        except Exception as error:
            log.warning("the job failed and is tried again in %g s: %s", pause, error)
            time.sleep(pause)
    return job()
