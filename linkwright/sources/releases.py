"""Publish multiple files atomically as a versioned release.

Each attempt writes to its own folder, which is invisible to readers until a commit record references it. The record
is moved into place atomically, and only if its version number is unused. Readers and restarted runs therefore always
see a complete release, either the previous or the new one. If writers overlap, as when a scheduler retries a job
that is still running, the later commit fails without modifying the other writer's files.

``manifest.json`` identifies the current release and consolidates the commit records, so readers need not open them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import SparkSession

from linkwright.sources import files


@dataclass(frozen=True)
class Release:
    """A versioned set of files. ``label`` identifies its inputs to the publisher, and ``facts`` holds its metadata."""

    number: int
    folder: str
    label: str | None
    facts: dict[str, Any]

    @property
    def name(self) -> str:
        """The folder name, relative to the store root."""
        return self.folder.rpartition("/")[2]


class ReleaseStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._manifest_path = f"{root}/manifest.json"

    def all(self) -> list[Release]:
        """Return all releases in version order, starting at 1."""
        return [self._release(**entry) for entry in self._manifest()["releases"]]

    def current(self) -> Release | None:
        manifest = self._manifest()
        return manifest["current"] and self._release(
            **manifest["releases"][manifest["current"] - 1]
        )

    def is_current(self, label: str) -> bool:
        current = self.current()
        return current is not None and current.label == label

    def get(self, number: int | None = None) -> Release:
        """Return release ``number``, by default the current one. Raise ``FileNotFoundError`` if it is unpublished."""
        release = (
            self.current()
            if number is None
            else next((r for r in self.all() if r.number == number), None)
        )
        if release is None:
            raise FileNotFoundError(
                f"{self.root} has no published version {number or ''}".rstrip()
            )
        return release

    @contextmanager
    def publishing(self, label: str | None = None) -> Iterator[Release]:
        """Yield the next release for the caller to populate its folder and ``facts``, then make it current on success.

        Raise ``RuntimeError`` if another job has published since the block began, leaving that job's release intact.
        """
        previous_entries = self._manifest()["releases"]
        number = len(previous_entries) + 1
        entry = {
            "number": number,
            "name": self._claim_folder(number),
            "label": label,
            "facts": {},
        }
        release = self._release(**entry)
        yield release
        files.write_json(self.spark, f"{release.folder}/commit.json", entry)
        if not files.move_if_free(
            self.spark, f"{release.folder}/commit.json", self._record_path(number)
        ):
            raise RuntimeError(f"another job published to {self.root} in the meantime")
        self._write_manifest(number, [*previous_entries, entry])

    def restore(self, number: int) -> None:
        """Make a previously published release current again."""
        self._write_manifest(self.get(number).number, self._manifest()["releases"])

    def _claim_folder(self, number: int) -> str:
        """Reserve a unique folder name: ``v000007`` for the first attempt at release 7, then ``v000007-2``, etc."""
        names = (
            f"v{number:06d}" + (f"-{attempt}" if attempt > 1 else "")
            for attempt in count(1)
        )
        return next(
            name
            for name in names
            if files.create_if_absent(self.spark, f"{self.root}/{name}/_claimed")
        )

    def _record_path(self, number: int) -> str:
        return f"{self.root}/commits/{number:06d}.json"

    def _release(
        self, number: int, name: str, label: str | None, facts: dict[str, Any]
    ) -> Release:
        return Release(number, f"{self.root}/{name}", label, facts)

    def _manifest(self) -> dict[str, Any]:
        """Load the manifest and replay any commits made after it was written."""
        try:
            manifest = files.read_json(self.spark, self._manifest_path)
        except FileNotFoundError:
            manifest = {"current": None, "releases": []}
        while files.exists(
            self.spark, commit_path := self._record_path(len(manifest["releases"]) + 1)
        ):
            manifest["releases"].append(files.read_json(self.spark, commit_path))
            manifest["current"] = len(manifest["releases"])
        return manifest

    def _write_manifest(self, current: int, releases: list[dict]) -> None:
        files.write_json(
            self.spark, self._manifest_path, {"current": current, "releases": releases}
        )
