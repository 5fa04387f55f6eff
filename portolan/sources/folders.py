"""Folders on any Hadoop-compatible file system, with crash-safe write operations.

This module never deletes data from earlier runs or other writers. Replaced data moves to a hidden
``_replaced`` folder, where it stays available for rollback until a retention policy removes it.
"""

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# These stores lack atomic rename, but support atomic, conditional (put-if-absent) file creation.
OBJECT_STORES = ("s3a", "gs")

_COMPLETE, _RECORD = "_COMPLETE", "_FILES"

_owned_files: dict[str, list[str]] = {}


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"


class Folder:
    """A path on a Hadoop file system; ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def touch(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._files.create((self / name)._location).close()

    def names(self) -> list[str]:
        """Return the sorted child names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        child_names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in child_names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._location).getLength()

    def move_child(self, name: str, target: "Folder") -> None:
        """Move a child into another folder."""
        target.create()
        if not self._files.rename((self / name)._location, (target / name)._location):
            raise OSError(f"could not move {name} from {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the small text file at this path."""
        with closing(self._files.open(self._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, failing if it already exists."""
        builder = self._files.createFile(self._location).recursive().overwrite(False)
        builder.opt("fs.option.create.conditional.overwrite", "true")
        with closing(builder.build()) as stream:
            stream.write(text.encode())

    def create_with(self, name: str, text: str) -> bool:
        """Atomically create this folder with one small file; return False if another writer won."""
        temp_folder = OwnedFolder(
            Folder(self.spark, self.path.rpartition("/")[0]), "_pending-"
        )
        try:
            if self._files.getUri().getScheme() in OBJECT_STORES:
                (self / name).write_text(text)
            else:
                # Renaming onto an existing folder would move the source inside it. Naming the
                # source after the file makes that move collide with the existing file and fail.
                (temp_folder / name / name).write_text(text)
                self._files.rename((temp_folder / name)._location, self._location)
        except Py4JJavaError:
            if not (self / name).exists():
                raise
        finally:
            temp_folder.remove()
        return (self / name).read_text() == text


class OwnedFolder(Folder):
    """A uniquely named child folder owned by this run; only owned folders can be deleted."""

    def __init__(self, parent: Folder, prefix: str = ""):
        super().__init__(
            parent.spark, f"{parent.path}/{prefix}{generate_unique_name()}"
        )

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the folder, or only ``child`` if given."""
        self._files.delete((self / child if child else self)._location, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.create()
        self._files.deleteOnExit(self._location)


@contextmanager
def new_batch(folder: Folder) -> Iterator[OwnedFolder]:
    """Yield a new batch folder, and mark it complete only if the ``with`` block succeeds."""
    batch = OwnedFolder(folder)
    yield batch
    batch.touch(_COMPLETE)


def list_complete_batches(folder: Folder) -> list[Folder]:
    """List the completed batches created by `new_batch`, oldest first."""
    batches = (folder / name for name in folder.names())
    return [batch for batch in batches if (batch / _COMPLETE).exists()]


@contextmanager
def replacing(folder: Folder, names: Sequence[str]) -> Iterator[Folder]:
    """Yield a staging folder whose children replace those of ``folder`` after the ``with`` block.

    Use this for files that consumers read from a fixed path. A child listed in ``names`` that the
    block does not write becomes empty. If the block fails, nothing changes. If the commit itself
    is interrupted, the next commit completes it.
    """
    with new_batch(folder / "_staged") as staged:
        yield staged
        for name in set(names) - set(staged.names()):
            (staged / name).create()
    commit_staged_children(folder, staged)


@contextmanager
def overwriting(folder: Folder, name: str) -> Iterator[Folder]:
    """Replace one child folder, as `replacing` does, and write a manifest of its file names.

    Files that this run previously wrote there are deleted individually, by their tracked names.
    Any other content of the child is moved to ``_replaced`` as usual.
    """
    child = folder / name
    with new_batch(folder / "_staged") as staged:
        yield staged / name
        written_files = (staged / name).names()
        (staged / name / _RECORD).write_text("\n".join(written_files))
    previous_files = _owned_files.pop(child.path, None)
    if (
        previous_files
        and (child / _RECORD).exists()
        and _read_manifest(child) == previous_files
    ):
        for file in [*previous_files, _RECORD]:
            child._files.delete((child / file)._location, False)
    commit_staged_children(folder, staged)
    _owned_files[child.path] = written_files


def read_manifest_paths(folder: Folder, name: str) -> list[str]:
    """Return the file paths of the latest `overwriting`; reading them fails if one is missing."""
    child = resolve_current_children(folder)[name] / name
    return [f"{child.path}/{file}" for file in _read_manifest(child)]


def commit_staged_children(folder: Folder, own: OwnedFolder | None = None) -> None:
    """Move fully staged children into place. Only the folder's single writer may call this."""
    staging = folder / "_staged"
    for staged in list_complete_batches(staging):
        backup_folder = folder / f"_replaced/{staged.name}"
        for name in staged.names():
            if (folder / name).exists():
                folder.move_child(name, backup_folder)
            staged.move_child(name, folder)
        if own and own.path == staged.path:
            own.remove()
        else:
            staging.move_child(staged.name, staging / "_applied")


def resolve_current_children(folder: Folder) -> dict[str, Folder]:
    """Map each child name to its current parent, which may be a staging folder during a commit.

    Readers use this to see the full result of a commit even if its writer was interrupted.
    """
    parents = [folder, *list_complete_batches(folder / "_staged")]
    return {name: parent for parent in parents for name in parent.names()}


def resolve_current_paths(folder: Folder) -> list[str]:
    """Return the paths of the children found by `resolve_current_children`."""
    return [
        f"{parent.path}/{name}"
        for name, parent in resolve_current_children(folder).items()
    ]


def _read_manifest(folder: Folder) -> list[str]:
    return (folder / _RECORD).read_text().splitlines()
