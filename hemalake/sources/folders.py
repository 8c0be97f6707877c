"""Output folders whose contents are replaced atomically.

Nothing is overwritten in place. A writer populates a new version folder and then marks it as published;
readers use the latest published version. A failed job therefore leaves the previous output intact, readers
never see partial writes, and no run deletes another run's output. No rename is required, so this works on any
Hadoop file system, including object stores. Concurrent writers to the same folder are not supported.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from hemalake.runtime import new_scratch_dir

_PUBLISHED = "_PUBLISHED"
_RELEASE = "_RELEASE"


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._new_path(self.path)).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._new_path(f"{self.path}/{name}"))

    def n_bytes(self) -> int:
        """Return the total size of all files, including those in subfolders."""
        return self._files.getContentSummary(self._new_path(self.path)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern relative to this folder."""
        statuses = self._files.globStatus(
            self._new_path(f"{glob_escaped(self.path)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in statuses or [])

    def visible_names(self) -> list[str]:
        """List entry names, excluding the hidden ones that readers skip."""
        return [path.rpartition("/")[2] for path in self.find("[^._]*")]

    def move_to(self, path: str) -> None:
        """Rename the folder to ``path``, which must not already exist."""
        target = self._new_path(path)
        self._files.mkdirs(self._files.makeQualified(target).getParent())
        if self._files.exists(target) or not self._files.rename(
            self._new_path(self.path), target
        ):
            raise OSError(f"Could not move {self.path} to {path}")

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small new file, such as a marker."""
        stream = self._files.create(self._new_path(f"{self.path}/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(f"{self.path}/{name}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()


class VersionedFolder(Folder):
    """A folder of numbered versions (``v00000001-...``). Only published versions are visible to readers."""

    def versions(self) -> list[str]:
        """Return the published version paths, oldest first."""
        return [_get_parent_path(marker) for marker in self.find(f"v*/{_PUBLISHED}")]

    def is_started(self) -> bool:
        """Return whether any version exists, published or not."""
        return bool(self.find(f"v{'[0-9]' * 8}-*"))

    def current(self) -> str:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing is published in {self.path}")
        return versions[-1]

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield the path of a new version, and publish it if the block exits without an error."""
        latest = max(map(version_number, self.versions()), default=0)
        name = f"v{latest + 1:08d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        self.write_text(f"{name}/{_PUBLISHED}")


class RollingFolder(VersionedFolder):
    """A versioned folder for long-running writers. Each instance retains only the last ``keep`` versions it wrote."""

    def __init__(self, spark: SparkSession, path: str, keep: int = 10):
        super().__init__(spark, path)
        self._keep = keep
        self._written: deque[str] = deque()

    @contextmanager
    def publishing(self) -> Iterator[str]:
        with super().publishing() as version:
            yield version
        self._written.append(version)
        if len(self._written) > self._keep:
            self._files.delete(self._new_path(self._written.popleft()), True)


class FixedPathFolder(Folder):
    """A fixed path that directly contains the active release's files, for readers that are not version-aware.

    Each release has its own folder, ``release_dir``, relative to ``history_path``, which must be on the same file
    system. Activating a release renames the previous one back into the history, then renames the new one to the fixed
    path. The path thus holds a complete release or, between the two renames, nothing, and no release is lost. This
    requires atomic directory renames, as on HDFS or a local file system; on a plain object store, use
    `VersionedFolder`.
    """

    def __init__(self, spark: SparkSession, path: str, history_path: str):
        super().__init__(spark, path)
        self._history = Folder(spark, history_path)
        self._written: set[str] = set()
        if f"{self._history.uri}/".startswith(f"{self.uri}/"):
            raise ValueError(
                f"The history {history_path} must lie outside the published path {path}."
            )

    def shown(self) -> str | None:
        """Return the active release's ``release_dir``, if any. Raise if the path contains unrelated files."""
        release_dir, *manifest = (
            self.read_text(_RELEASE).split("\n") if self.exists(_RELEASE) else [None]
        )
        if release_dir and not self._history.exists(_get_parent_path(release_dir)):
            raise FileExistsError(
                f"{self.path} holds a release that is not from the history {self._history.path}."
            )
        if unexpected := set(self.visible_names()).difference(manifest):
            raise FileExistsError(
                f"{self.path} holds content from elsewhere, such as {min(unexpected)}. Move it away."
            )
        return release_dir

    def location(self, release_dir: str) -> str:
        """Return the current location of a release's files."""
        return (
            self.path
            if self.shown() == release_dir
            else f"{self._history.path}/{release_dir}"
        )

    @contextmanager
    def writing(self, release_dir: str) -> Iterator[str]:
        """Yield the path for a new release, which can be activated if the block exits without an error."""
        release = Folder(self.spark, f"{self._history.path}/{release_dir}")
        yield release.path
        release.write_text(_RELEASE, "\n".join([release_dir, *release.visible_names()]))
        self._written.add(release_dir)

    def show(self, release_dir: str) -> None:
        """Activate a release by moving it to the fixed path. If interrupted, retrying completes the swap."""
        previous = self.shown()
        if previous == release_dir:
            return
        self.require(release_dir)
        if self.exists():
            self.move_to(
                f"{self._history.path}/{previous or f'empty-{uuid.uuid4().hex}'}"
            )
        Folder(self.spark, f"{self._history.path}/{release_dir}").move_to(self.path)

    def require(self, release_dir: str) -> None:
        if not Folder(self.spark, self.location(release_dir)).exists(_RELEASE):
            raise FileNotFoundError(
                f"The release {release_dir} is no longer in {self._history.path}"
            )

    def discard_superseded(self) -> None:
        """Delete the inactive releases written by this instance, including their entire parent folders."""
        for release_dir in self._written - {self.shown()}:
            self._files.delete(
                self._new_path(f"{self._history.path}/{_get_parent_path(release_dir)}"),
                True,
            )


class KeyedFolders(Folder):
    """One `VersionedFolder` per key, so that each key's contents can be replaced independently."""

    def of(self, *key: object) -> VersionedFolder:
        """Return the folder for a key, named with a readable slug plus a hash to avoid collisions."""
        slug = re.sub(r"[^A-Za-z0-9]+", "_", "_".join(map(str, key))).strip("_")[:80]
        digest = hashlib.sha256(repr([str(part) for part in key]).encode()).hexdigest()[
            :16
        ]
        return VersionedFolder(self.spark, f"{self.path}/{slug}-{digest}")

    def current(self) -> list[str]:
        """Return the latest published version path for each key."""
        versions = [
            _get_parent_path(marker) for marker in self.find(f"*/v*/{_PUBLISHED}")
        ]
        return list(
            {_get_parent_path(version): version for version in versions}.values()
        )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new path in the shared scratch folder, and delete it on exit."""
    folder = Folder(spark, new_scratch_dir(spark, purpose))
    try:
        yield folder.path
    finally:
        folder._files.delete(folder._new_path(folder.path), True)


def version_number(version: str) -> int:
    return int(re.search(r"/v([0-9]+)-[^/]*$", version)[1])


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_parent_path(path: str) -> str:
    return path.rpartition("/")[0]
