"""Versioned outputs that are updated by publishing a new version.

Each write attempt uses its own directory and commits by writing a manifest there. Readers use the
latest directory with a manifest. As a result, partial writes are never visible, the previous
version stays readable during a write, and retries need no cleanup.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from connsift.sources.storage import list_folder, exists, read_json, write_json

_MANIFEST = "_manifest.json"
# Spark's partition discovery exposes directories with this prefix as a ``version`` column.
_PREFIX = "version="


@dataclass(frozen=True)
class Version:
    """A committed version of an output and its manifest."""

    number: int
    folder: str
    manifest: dict


class VersionStore:
    """Manages the versions of one output under ``root``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        version_numbers = (
            int(name.removeprefix(_PREFIX))
            for name in list_folder(spark, root, _PREFIX)
        )
        self._highest_seen = max(version_numbers, default=0)

    def finished(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in range(self._last_attempt(), 0, -1):
            manifest_path = f"{self.folder(number)}/{_MANIFEST}"
            if exists(self.spark, manifest_path):
                yield Version(
                    number, self.folder(number), read_json(self.spark, manifest_path)
                )

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.finished(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no finished output under {self.root}")
        return version

    def publish(self, write_fn: Callable[[str], dict | None]) -> Version:
        """Call ``write_fn`` with a new version directory, then commit the manifest it returns."""
        number = self._last_attempt() + 1
        version_dir = self.folder(number)
        manifest = write_fn(version_dir) or {}
        write_json(self.spark, f"{version_dir}/{_MANIFEST}", manifest)
        return Version(number, version_dir, manifest)

    def folder(self, number: int) -> str:
        return f"{self.root}/{_PREFIX}{number:08d}"

    def _last_attempt(self) -> int:
        """Return the highest version number, whether committed or not.

        Only checks beyond the cached maximum, since a stream adds a version with every micro-batch.
        """
        while exists(self.spark, self.folder(self._highest_seen + 1)):
            self._highest_seen += 1
        return self._highest_seen
