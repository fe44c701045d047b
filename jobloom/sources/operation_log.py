"""Logging for store operations, in the format that `jobloom.operators.logs` parses."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

# Format string for the `logging` handler that writes the log files.
LINE_FORMAT = "%(asctime)s - %(levelname)s - %(message)s"

log = logging.getLogger(__name__)


@contextmanager
def logged(operation: str, arguments: str) -> Iterator[None]:
    """Log an operation's start, then its completion or failure with the elapsed seconds."""
    log.info("Starting %s - args: %s", operation, arguments)
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error(
            "Error in %s after %.2fs: %s",
            operation,
            time.monotonic() - start_time,
            error,
        )
        raise
    log.info("Completed %s in %.2fs", operation, time.monotonic() - start_time)
