"""Table commit state and the read snapshots derived from it."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickshelf.tables.catalog import CatalogTable, TableError
from tickshelf.tables.layout import COMMIT, SEGMENT_KEY

STATE_PROPERTY = "tickshelf.state"

# Replacement data for segment k is staged as segment k + STAGING_OFFSET.
STAGING_OFFSET = 10**14
FIRST_STAGED_KEY = STAGING_OFFSET // 2

# During the initial load, rows with a null timestamp are staged under this key. Quarantining
# them from there avoids a second full scan of the source.
PARKING_KEY = FIRST_STAGED_KEY


@dataclass(frozen=True)
class Changes:
    """The segments that a commit appends to, replaces, drops, or only reindexes."""

    appended: list[int] = field(default_factory=list)
    replaced: list[int] = field(default_factory=list)
    dropped: list[int] = field(default_factory=list)
    reindexed: list[int] = field(default_factory=list)

    @property
    def keys(self) -> list[int]:
        """The sorted keys of all segments affected by the commit."""
        return sorted({*self.appended, *self.replaced, *self.dropped, *self.reindexed})

    @property
    def removes_files(self) -> bool:
        """Whether the commit deletes files that a reader may be using."""
        return bool(self.replaced or self.dropped or self.reindexed)


@dataclass(frozen=True)
class TableState:
    """A table's commit state, stored in a single table property.

    Attributes:
        commit: The last published commit; the initial load is 0. Later commits are not visible.
        writing: The changes of an in-progress commit that is not yet published.
        writer: A random ID for that write attempt, used to detect a takeover by another writer.
        settling: The changes of a published commit that is not yet finalized.
        unsorted: Segments that received unsorted appends and await compaction.
        labels: Idempotency keys of one-off changes that have already been applied.
        last_seq: An upper bound on the stored sequence numbers, if known.
        last_delivery: The delivery number of the last numbered batch ingested.
        last_removal: The last commit that removed files.
    """

    commit: int = 0
    writing: Changes = field(default_factory=Changes)
    writer: str | None = None
    settling: Changes = field(default_factory=Changes)
    unsorted: list[int] = field(default_factory=list)
    labels: list[str] = field(default_factory=list)
    last_seq: int | None = None
    last_delivery: int | None = None
    last_removal: int = 0

    @classmethod
    def load(cls, storage: CatalogTable) -> TableState:
        """Load the state from the catalog. A table still being created has the initial state."""
        json_str = storage.properties().get(STATE_PROPERTY)
        return cls() if json_str is None else cls.from_json(json_str)

    @classmethod
    def from_json(cls, json_str: str) -> TableState:
        """Deserialize the state from its table property value."""
        state_dict = json.loads(json_str)
        changes = {
            phase: Changes(**state_dict[phase]) for phase in ("writing", "settling")
        }
        return cls(**(state_dict | changes))

    def save(self, storage: CatalogTable) -> None:
        """Save the state to the catalog atomically."""
        storage.set_property(STATE_PROPERTY, json.dumps(asdict(self)))


@dataclass(frozen=True)
class Snapshot:
    """A view of a table as of its last published commit, including metadata columns.

    Its DataFrames are pinned to a fixed set of files. They return exactly that commit's rows, or
    fail if a later commit has removed a file. They never mix table versions.
    """

    storage: CatalogTable
    state: TableState
    segments: list[int]

    @classmethod
    def take(cls, storage: CatalogTable, state: TableState) -> Snapshot:
        """Create a snapshot for ``state``. Raise ``TableError`` if a segment swap is incomplete."""
        all_keys = storage.partitions()
        active_keys = [key for key in all_keys if key < FIRST_STAGED_KEY]
        if state.settling.replaced and active_keys != all_keys:
            raise TableError(
                f"Segments of {storage.name} are being exchanged. Try again, or run recover() "
                "if the writer has stopped."
            )
        return cls(storage, state, sorted({*active_keys} - {*state.settling.dropped}))

    @property
    def partitions(self) -> list[int]:
        """The partition keys in ascending order."""
        return sorted(self.partitions_of(self.segments))

    @property
    def rows(self) -> DataFrame:
        """All rows in the snapshot."""
        return self.rows_in(self.segments)

    def partitions_of(self, segments: Iterable[int]) -> set[int]:
        """Return the keys of the partitions that contain the given segments."""
        return {self.storage.grouping.of(key) for key in segments}

    def segments_of(self, partitions: Collection[int]) -> list[int]:
        """Return the segment keys of the given partitions in ascending order."""
        return [
            key for key in self.segments if self.storage.grouping.of(key) in partitions
        ]

    def rows_in(
        self, segments: Iterable[int], *, files_apart: bool = False
    ) -> DataFrame:
        """Read the requested segments that exist, without listing the files of any others."""
        selected = {*segments} & {*self.segments}
        excluded = {*self.segments, *self.state.settling.dropped} - selected
        full_partitions = self.partitions_of(selected) - self.partitions_of(excluded)
        remaining_segments = selected - {*self.segments_of(full_partitions)}
        df = self.storage.read_partitions(
            remaining_segments, full_partitions, files_apart=files_apart
        )
        self.check_files_remain()
        is_published = col(COMMIT) <= self.state.commit
        return df.filter(is_published & (col(SEGMENT_KEY) < FIRST_STAGED_KEY))

    def check_files_remain(self) -> None:
        """Raise ``TableError`` if a later commit removed files, invalidating the file listings."""
        if TableState.load(self.storage).last_removal != self.state.last_removal:
            raise TableError(
                f"{self.storage.name} was rewritten during the read. Try again."
            )
