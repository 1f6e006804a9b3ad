"""Table version log: numbered JSON manifests listing the Parquet paths in each version."""

import json
from dataclasses import asdict, dataclass
from typing import Any

from tillhouse.errors import ConcurrentWriteError
from tillhouse.storage.files import Location


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    `paths` are relative to the table's folder. `figures` holds metrics for the rows this version
    wrote, which is all rows after a replace. `batches` holds the batch IDs committed since the last
    replace, as inclusive ranges. `built_from` identifies each input.
    """

    number: int
    schema: dict[str, Any]
    paths: list[str]
    figures: dict[str, Any]
    batches: list[list[int]]
    built_from: dict | None

    def includes(self, batch: int | None) -> bool:
        """Return whether the given batch ID has already been committed."""
        return batch is not None and any(
            start <= batch <= end for start, end in self.batches
        )


def add_batch_to_ranges(version: Version | None, batch: int | None) -> list[list[int]]:
    """Return the version's batch ranges with `batch` added, merging adjacent ranges."""
    ranges = [
        *(version.batches if version else []),
        *([] if batch is None else [[batch, batch]]),
    ]
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start == merged[-1][1] + 1:
            start = merged.pop()[0]
        merged.append([start, end])
    return merged


class VersionLog:
    """A table's version history, numbered consecutively from 1."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._last_seen = 0

    def file(self, number: int) -> Location:
        return self._folder / f"{number:010d}.json"

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if there is none.

        The folder is listed only until a version is found, since streaming writes fill it quickly.
        """
        number = self._last_seen
        if not number:
            names = [
                name for name in self._folder.child_names() if name.endswith(".json")
            ]
            number = int(names[-1].removesuffix(".json")) if names else 0
        while self.file(number + 1).exists():
            number += 1
        self._last_seen = number
        return number

    def load(self, number: int) -> Version:
        fields = json.loads(self.file(number).read_text())
        if "batch" in fields:
            # Legacy manifests store only the last batch ID, which implies all earlier batches.
            last_batch = fields.pop("batch")
            fields["batches"] = [] if last_batch is None else [[0, last_batch]]
        return Version(**fields)

    def add(self, version: Version) -> None:
        file = self.file(version.number)
        if not file.create_text(json.dumps(asdict(version), default=str)):
            raise ConcurrentWriteError(f"Another job wrote {file} first")
