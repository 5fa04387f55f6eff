"""Versioned data directories, with each version committed atomically by one small manifest.

Data is written once, to a unique path, and never moved. A version's manifest lists its partition
directories (*parts*), so readers see all of a change or none of it on any file system. A manifest
can be created only once: if two writers start from the same version, one of them fails.

    write=<name>/yr=2014/part-*.parquet     _versions/00000007/manifest
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from portolan.sources.folders import Folder, OwnedFolder

_MANIFEST = "manifest"


class StaleVersionError(RuntimeError):
    """Another writer committed a version after this one started. Nothing was changed."""


@dataclass(frozen=True)
class Version:
    """A snapshot of a directory, with the ``action`` and load that created it. Numbered from 0.

    ``parts`` holds relative partition paths, and ``notes`` holds arbitrary writer metadata.
    """

    number: int = -1
    action: str = ""
    load_id: str = ""
    parts: Sequence[str] = ()
    notes: Mapping[str, object] = field(default_factory=dict)

    def parts_of(self, partition_values: Collection[int]) -> list[str]:
        """Return the relative partition paths for the given partition values."""
        return [part for part in self.parts if part_value(part) in partition_values]

    def followed_by(
        self,
        action: str,
        load_id: str,
        excluded_parts: Collection[str] = (),
        **notes: object,
    ) -> "Version":
        """Return the next version, not yet committed, without ``excluded_parts``."""
        retained_parts = sorted(set(self.parts).difference(excluded_parts))
        return Version(self.number + 1, action, load_id, retained_parts, notes)


def part_value(part: str) -> int:
    """Parse the partition value from a partition path."""
    return int(part.rpartition("=")[2])


@dataclass(frozen=True)
class VersionLog:
    """The commit log of one versioned directory."""

    folder: Folder

    def version(self, number: int | None = None) -> Version:
        """Return a version, by default the latest. Version -1 is the initial empty state."""
        number = self._latest() if number is None else number
        if number == Version.number:
            return Version()
        manifest = self._place(number) / _MANIFEST
        if not manifest.exists():
            raise ValueError(f"{self.folder.path} has no version {number}")
        return Version(**json.loads(manifest.read_text()))

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self.version(number) for number in range(self._latest() + 1)]

    def paths(self, parts: Collection[str]) -> list[str]:
        """Resolve relative partition paths to full paths, in sorted order."""
        return [f"{self.folder.path}/{part}" for part in sorted(parts)]

    def outdated_paths(self, num_retained: int) -> list[str]:
        """Return the paths that only versions older than the latest ``num_retained`` reference.

        Intended for retention policies. The latest version is always retained.
        """
        history = self.history()
        retained = {
            part
            for version in history[-max(num_retained, 1) :]
            for part in version.parts
        }
        return self.paths(
            {part for version in history for part in version.parts} - retained
        )

    def require_latest(self, number: int) -> None:
        """Raise `StaleVersionError` unless ``number`` is the latest version."""
        if (latest := self._latest()) != number:
            raise StaleVersionError(
                f"{self.folder.path} is at version {latest}, not {number}"
            )

    def commit(
        self,
        draft: Version,
        write: Callable[[str], None] | None = None,
        *,
        if_empty: bool = True,
    ) -> None:
        """Commit a draft version, adding the partitions that ``write`` creates under a new path.

        If ``if_empty`` is false, an empty write creates no version. A writer that fails or hits a
        commit conflict deletes its output. A killed writer leaves an orphaned directory.
        """
        self.require_latest(draft.number - 1)
        write_dir = OwnedFolder(self.folder, "write=")
        try:
            if write:
                write(write_dir.path)
        except Exception:
            write_dir.remove()
            raise
        added = [f"{write_dir.name}/{name}" for name in write_dir.names()]
        if not added:
            write_dir.remove()
        if added or if_empty:
            manifest = json.dumps(
                asdict(replace(draft, parts=[*draft.parts, *added])), indent=1
            )
            if not self._place(draft.number).create_with(_MANIFEST, manifest):
                write_dir.remove()
                raise StaleVersionError(
                    f"{self.folder.path} got version {draft.number} from another"
                )

    def _latest(self) -> int:
        version_dirs = (self.folder / "_versions").names()
        if not version_dirs and any(
            not name.startswith("write=") for name in self.folder.names()
        ):
            raise ValueError(
                f"{self.folder.path} holds data without versions; load it anew"
            )
        return int(version_dirs[-1]) if version_dirs else Version.number

    def _place(self, number: int) -> Folder:
        return self.folder / f"_versions/{number:08}"
