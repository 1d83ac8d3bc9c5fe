"""Named stages for logging and error reporting in long-running jobs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from demoyard.errors import StageFailed

log = logging.getLogger(__name__)


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Run a block as a named stage, wrapping any error in `StageFailed` with that name."""
    log.info("stage %s started", name)
    try:
        yield
    except Exception as error:
        raise StageFailed(name, error) from error
