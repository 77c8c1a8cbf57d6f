"""Track job runs to distinguish a resumed run from a new one."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from reeltally.sources.folders import Folder


@contextmanager
def resumable_run(log: Folder, run_id: str | None) -> Iterator[str]:
    """Yield the label a job uses to checkpoint its completed steps.

    Uses ``run_id`` if given, e.g. a scheduler's run date. Otherwise the generated label stays the
    same until a run completes, so rerunning an interrupted job resumes it.
    """
    default_label = f"run{len(log.names()) + 1}"
    yield run_id or default_label
    log.add_marker(default_label)
