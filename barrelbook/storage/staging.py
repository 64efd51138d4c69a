"""Crash-safe writes to an output directory, so an interrupted job never loses or duplicates data.

Spark's ``append`` and ``overwrite`` modes are not atomic. Each change is therefore written in full
under ``_staging``, marked ready, and only then renamed into place. A failure before the marker is
written leaves the directory untouched; after that, the next writer completes the renames. Replaced
data is backed up under ``_previous``. Concurrent writers to the same directory are not supported.
"""

import logging
import posixpath
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import StrEnum
from uuid import uuid4

from pyspark.sql import SparkSession

from barrelbook.storage.files import FileSystem

log = logging.getLogger(__name__)

_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


class WriteMode(StrEnum):
    """How staged files are combined with the existing files in the output directory."""

    APPEND = "append"
    REPLACE_ALL = "replace_all"
    REPLACE_PARTITIONS = "replace_partitions"


@dataclass(frozen=True)
class StagedChange:
    """A staged change. Spark writes its files to ``output``."""

    folder: str
    mode: WriteMode

    @property
    def output(self) -> str:
        return f"{self.folder}/output"


class StagedFolder:
    """An output directory at ``path`` that is modified only through staged changes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        parent, name = posixpath.split(path.rstrip("/"))
        self._path = path
        self._staging = posixpath.join(parent, "_staging", name)
        self._previous = posixpath.join(parent, "_previous", name)
        self._files = FileSystem(spark, path)

    def begin(self, mode: WriteMode) -> StagedChange:
        """Allocate a staging path for a new change. No files exist until its output is written."""
        name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex}-{mode}"
        return StagedChange(f"{self._staging}/{name}", mode)

    def commit(self, change: StagedChange) -> None:
        """Publish a change from :meth:`begin` whose output is complete."""
        self._files.touch(f"{change.folder}/{_READY}")
        self._publish(change)
        self._files.discard(change.folder)

    def abandon(self, change: StagedChange) -> None:
        """Abort a change from :meth:`begin` and delete its staged files."""
        self._files.discard(change.folder)

    def recover(self) -> None:
        """Finish publishing any change that an interrupted job had marked ready."""
        for name in self._files.names_in(self._staging):
            change = StagedChange(
                f"{self._staging}/{name}", WriteMode(name.rpartition("-")[2])
            )
            markers = self._files.names_in(change.folder)
            if _READY in markers and _PUBLISHED not in markers:
                log.warning("finishing the interrupted change %s", change.folder)
                self._publish(change)
                self._files.touch(f"{change.folder}/{_PUBLISHED}")

    def _publish(self, change: StagedChange) -> None:
        """Move staged output into place. Idempotent, since only unmoved files remain in staging."""
        backup_path = self._previous + change.folder.removeprefix(self._staging)
        if change.mode is WriteMode.APPEND:
            self._add(change.output, self._path)
        elif change.mode is WriteMode.REPLACE_PARTITIONS:
            for name in self._data_in(change.output):
                self._swap(
                    f"{change.output}/{name}",
                    f"{self._path}/{name}",
                    f"{backup_path}/{name}",
                )
        elif self._files.exists(change.output):
            self._swap(change.output, self._path, backup_path)

    def _add(self, source: str, target: str) -> None:
        """Recursively merge ``source`` into ``target``.

        File names are unique per write, so only partition directories can already exist.
        """
        for name in self._data_in(source):
            merge_or_move = (
                self._add
                if self._files.exists(f"{target}/{name}")
                else self._files.move
            )
            merge_or_move(f"{source}/{name}", f"{target}/{name}")

    def _swap(self, source: str, target: str, backup_path: str) -> None:
        if self._files.exists(target):
            self._files.move(target, backup_path)
        self._files.move(source, target)

    def _data_in(self, directory: str) -> list[str]:
        return [
            name
            for name in self._files.names_in(directory)
            if not name.startswith(("_", "."))
        ]
