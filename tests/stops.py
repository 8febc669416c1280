"""Fault injection helpers that simulate a job crash after each file operation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from linkwright.sources import files

_WRITE_OPERATIONS = [
    *((DataFrameWriter, name) for name in ("parquet", "csv")),
    *((files, name) for name in ("write_bytes", "write_json", "move_if_free")),
]


def run_until_crash(
    job: Callable[[], object], should_crash: Callable[[str], bool]
) -> bool:
    """Run ``job``, crashing it after a write whose path satisfies ``should_crash``. Return whether it crashed."""

    def inject_crash(operation: Callable) -> Callable:
        def wrapper(target, path, *args, **kwargs):
            result = operation(target, path, *args, **kwargs)
            if should_crash(path):
                raise InterruptedError(path)
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for target, name in _WRITE_OPERATIONS:
            patch.setattr(target, name, inject_crash(getattr(target, name)))
        try:
            job()
        except InterruptedError:
            return True
    return False


def crash_after_each_write(
    job: Callable[[], object], directory: str | Path
) -> Iterator[int]:
    """Rerun ``job`` until it completes, crashing the nth attempt after its nth write under ``directory``."""
    for attempt in count():
        write_counter = count()
        if not run_until_crash(
            job, lambda path: str(directory) in path and next(write_counter) >= attempt
        ):
            return
        yield attempt


def file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
