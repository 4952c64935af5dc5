"""Swap files and subfolders of a table while keeping the full table readable at every step."""

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from quayside.sources.storage import Location

PREFIX = "swap-"
_MAX_CONCURRENT_MOVES = 8


class Swap:
    """A resumable update to `folder`, staged in a separate work folder. Files are moved, never copied or deleted.

    1. New files are staged in `incoming`, and the `ready` marker lists the paths they replace.
    2. Those paths are archived in `retired`. Until the `cleared` marker exists, the table is the folder plus `retired`.
    3. The new files are moved in. Until the `applied` marker exists, the table is the folder plus `incoming`.
    """

    def __init__(self, folder: Location, metadata_dir: Location, name: str) -> None:
        self._folder = folder
        self._work = metadata_dir / name
        self.incoming = self._work / "incoming"
        self._retired = metadata_dir / "retired" / name.removeprefix(PREFIX)

    @classmethod
    def unfinished(cls, folder: Location, metadata_dir: Location) -> list["Swap"]:
        """Return any swap that was started but not completed."""
        swaps = [
            cls(folder, metadata_dir, name)
            for name in metadata_dir.names()
            if name.startswith(PREFIX)
        ]
        return [
            swap for swap in swaps if swap._has("ready") and not swap._has("applied")
        ]

    def rest_of_table(self) -> Location:
        """Return the location of the table's files that are currently outside its folder."""
        return self.incoming if self._has("cleared") else self._retired

    def begin(self, replaced_paths: Sequence[str]) -> None:
        """Record the relative paths that `incoming` replaces. After this, any run can `finish` the swap."""
        (self._work / "ready").write_note(json.dumps(list(replaced_paths)))

    def finish(self) -> None:
        """Complete any pending moves and mark the swap as applied."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            if not self._has("cleared"):
                list(
                    pool.map(
                        self._move_out, json.loads((self._work / "ready").read_note())
                    )
                )
                (self._work / "cleared").write_note("")
            list(pool.map(self._move_in, self.incoming.data_names()))
        (self._work / "applied").write_note("")

    def _has(self, marker: str) -> bool:
        return (self._work / marker).exists()

    def _move_out(self, path: str) -> None:
        if (source := self._folder / path).exists():
            source.move_to(self._retired / path)

    def _move_in(self, path: str) -> None:
        """Move a staged path into the table, merging recursively if the subfolder already exists."""
        source = self.incoming / path
        target = self._folder / path
        if not target.exists():
            source.move_to(target)
        elif not source.is_file():
            for name in source.data_names():
                self._move_in(f"{path}/{name}")
