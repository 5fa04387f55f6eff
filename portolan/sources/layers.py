"""LSM-style tables for frequent updates, with a write cost that scales with the update size.

Each part is a stack of layers, and a key resolves to its row in the topmost layer containing it.
An update is merged with the layers that are not much larger than it and stacked on top of the rest
(Bentley and Saxe, 1980). Each row is therefore rewritten a logarithmic number of times, and stacks
stay shallow because each layer is more than `GROWTH_FACTOR` times the size of the one above it.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from portolan.sources.folders import (
    Folder,
    OwnedFolder,
    list_complete_batches,
    new_batch,
)

GROWTH_FACTOR = 8
# Below this row count, rewriting a layer is cheaper than merging it on read.
SMALL_LAYER_ROWS = 200_000

_MANIFEST_FILE = "_LAYERS"


class Layer(NamedTuple):
    """A layer's ``level`` (0 is the bottom) and the number of ``changes`` merged into it."""

    level: int = 0
    changes: int = 0
    path: str = ""


def plan_next_layer(
    stack: Sequence[Layer], num_changes: int, small_rows: int = SMALL_LAYER_ROWS
) -> Layer:
    """Plan the layer for an update. It merges all existing layers at or above its level."""
    level = len(stack)
    while level and stack[level - 1].changes <= max(
        GROWTH_FACTOR * num_changes, small_rows
    ):
        level -= 1
        num_changes += stack[level].changes
    return Layer(level, num_changes)


class LayeredParts:
    """The layers stored in a folder. Each write is a batch that adds one layer to some parts.

    A writer deletes only the superseded layers that it wrote itself. Deletion is deferred by one
    write so that in-flight readers can finish.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._own: list[tuple[OwnedFolder, dict[str, Layer]]] = []

    def current(self) -> dict[str, list[Layer]]:
        """Return each part's stack, bottom first. A batch with no manifest holds full snapshots."""
        stacks: dict[str, list[Layer]] = {}
        for batch in list_complete_batches(self.folder):
            manifest_file = batch / _MANIFEST_FILE
            manifest = (
                json.loads(manifest_file.read_text()) if manifest_file.exists() else {}
            )
            for name in batch.names():
                layer = Layer(*manifest.get(name, ()), path=f"{batch.path}/{name}")
                lower_layers = [
                    other for other in stacks.get(name, ()) if other.level < layer.level
                ]
                stacks[name] = [*lower_layers, layer]
        return stacks

    @contextmanager
    def adding(self, layers: Mapping[str, Layer]) -> Iterator[Folder]:
        """Yield a batch folder whose children are atomically committed as ``layers`` on success."""
        self._remove_own_outdated()
        with new_batch(self.folder) as batch:
            yield batch
            manifest = {
                name: (layer.level, layer.changes) for name, layer in layers.items()
            }
            (batch / _MANIFEST_FILE).write_text(json.dumps(manifest))
        self._own.append((batch, dict(layers)))

    def _remove_own_outdated(self) -> None:
        newer_layers: dict[str, Layer] = {}
        for batch, layers in reversed(self._own):
            for name in layers.keys() & newer_layers.keys():
                if newer_layers[name].level <= layers[name].level:
                    batch.remove(name)
                    del layers[name]
            if not layers:
                batch.remove()
            newer_layers |= layers
        self._own = [(batch, layers) for batch, layers in self._own if layers]
