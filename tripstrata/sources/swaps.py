"""Recoverable file swaps that keep a Parquet table's current rows in the table folder itself.

New files are staged under `_history`, which readers ignore. A single rename commits the plan of
file moves, and the next reader or writer completes any that remain. Nothing is deleted:
superseded files are moved to `_history/<number>/old`.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tripstrata.sources.folders import VISIBLE_FILES_GLOB, Folder

_PENDING_SWAP_PATH = "_history/pending"


class SwapManager:
    """Manages file swaps for one folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._root = Folder(spark, path)

    @contextmanager
    def replacing(
        self, names: Collection[str], notes: Collection[str] = ()
    ) -> Iterator[str]:
        """Yield a staging path whose files replace the named entries, unless the block raises.

        The `notes` are committed atomically with the swap.
        """
        if self._root.contains("_spark_metadata"):
            raise ValueError(
                f"{self._path} belongs to a stream, which keeps a list of its files."
            )
        latest_swap = self._root.last_name("_history/[0-9]*") or "0"
        swap_dir = f"_history/{int(latest_swap.removesuffix('.done')) + 1:010d}"
        yield f"{self._path}/{swap_dir}/new"
        moves = [(name, f"{swap_dir}/old/{name}") for name in names]
        moves += [
            (f"{swap_dir}/new/{name}", name)
            for name in self._arrivals(swap_dir, "", set(names))
        ]
        plan = {"swap": swap_dir, "moves": moves, "notes": list(notes)}
        self._root.write_text(f"{swap_dir}/plan", json.dumps(plan))
        self._root.move(f"{swap_dir}/plan", _PENDING_SWAP_PATH)
        self.finish()

    def finish(self) -> None:
        """Complete the pending swap, if any."""
        if self._root.has(_PENDING_SWAP_PATH):
            plan = json.loads(self._root.read_text(_PENDING_SWAP_PATH))
            for source, target in (
                *plan["moves"],
                (_PENDING_SWAP_PATH, f"{plan['swap']}.done"),
            ):
                self._root.move(source, target)

    def count(self) -> int:
        """Return the number of completed swaps."""
        return len(self._completed())

    def notes(self) -> list[str]:
        """Return the notes from all completed swaps."""
        plans = (
            json.loads(self._root.read_text(f"_history/{name}"))
            for name in self._completed()
        )
        return [note for plan in plans for note in plan["notes"]]

    def superseded(self) -> dict[str, int]:
        """Return the size in bytes of each obsolete swap folder, keyed by URI."""
        paths = (
            f"{self._path}/_history/{name.removesuffix('.done')}"
            for name in self._completed()
        )
        folders = (Folder(self._spark, path) for path in paths)
        return {folder.uri: folder.size() for folder in folders if folder.exists()}

    def _completed(self) -> list[str]:
        self.finish()
        return self._root.names("_history/*.done")

    def _arrivals(
        self, swap_dir: str, prefix: str, replaced_names: set[str]
    ) -> Iterator[str]:
        """Yield the staged entries to move in, recursing into existing, unreplaced subfolders."""
        for entry in Folder(self._spark, f"{self._path}/{swap_dir}/new/{prefix}").names(
            VISIBLE_FILES_GLOB
        ):
            name = prefix + entry
            if name in replaced_names or not self._root.has(name):
                yield name
            else:
                yield from self._arrivals(swap_dir, f"{name}/", replaced_names)
