"""Test helpers to inject a crash before or after a commit and to track partition reads."""

import itertools
import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from logscope.sources.paths import Location
from logscope.sources.store import Snapshot, Table


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_commit(number: int, *, after: bool = False) -> Iterator[None]:
    """Raise `SimulatedCrash` at the `number`th commit within the context.

    The crash occurs just before the commit is published, or just after if `after` is true.
    """
    original_publish = Location.publish_as
    commit_counter = itertools.count(1)

    def publish_with_crash(staged: Location, target: Location) -> None:
        should_crash = next(commit_counter) == number
        if after or not should_crash:
            original_publish(staged, target)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(Location, "publish_as", publish_with_crash):
        yield


@contextmanager
def partitions_read(table: Table) -> Iterator[set[int]]:
    """Record the partitions of `table` that appear in the input files of any read."""
    original_changes = Snapshot.changes
    partitions = set()

    def spy_on_changes(snapshot: Snapshot, source_table: Table, *args, **kwargs):
        changes_df = original_changes(snapshot, source_table, *args, **kwargs)
        pattern = rf"/{table.name}/[\w-]+/_partition=(-?\d+)/"
        partitions.update(
            map(int, re.findall(pattern, " ".join(changes_df.inputFiles())))
        )
        return changes_df

    with mock.patch.object(Snapshot, "changes", spy_on_changes):
        yield partitions
