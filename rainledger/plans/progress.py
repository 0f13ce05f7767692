"""Progress reporting for pipeline jobs."""

import logging
from collections.abc import Callable, Mapping

# Called after each step with the step name and its metrics.
ProgressCallback = Callable[[str, Mapping[str, object]], None]

_log = logging.getLogger("rainledger")


def log_progress(step: str, figures: Mapping[str, object]) -> None:
    _log.info(
        "%s: %s", step, ", ".join(f"{name}={value}" for name, value in figures.items())
    )
