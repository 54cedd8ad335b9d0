"""Sequential runner for pipeline stages."""

import logging
from collections.abc import Callable, Mapping

logger = logging.getLogger(__name__)


def run_stages(
    stages: Mapping[str, Callable[[], object]], start_at: str | None = None
) -> None:
    """Run the named stages in order, from ``start_at`` if given, stopping at the first failure.

    If every stage overwrites its own output, a failed run can resume from the failed stage, or
    from any earlier one, without losing or duplicating rows.
    """
    names = list(stages)
    if start_at is not None and start_at not in names:
        raise ValueError(f"Unknown stage {start_at!r}; choose from {names}")
    for name in names[names.index(start_at) if start_at else 0 :]:
        logger.info("Running stage %s", name)
        try:
            stages[name]()
        except Exception:
            logger.error("Stage %s failed; the run can be resumed from it", name)
            raise
