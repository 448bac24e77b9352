"""Fault injection helpers to crash a job between write and commit, then inspect its files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from riskloom.sources.store import Store


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stop_before_commit(*names: str, stages: tuple[str, ...] = ("",)) -> Iterator[None]:
    """Crash after the named outputs (any by default) are written but before they are committed."""
    original_commit = Store.commit

    def failing_commit(store: Store, outputs, *args, **kwargs) -> None:
        if store.path.endswith(stages) and (not names or set(names) & set(outputs)):
            raise SimulatedCrash
        original_commit(store, outputs, *args, **kwargs)

    with patch.object(Store, "commit", failing_commit):
        yield


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
