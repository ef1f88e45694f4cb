"""Fault injection for simulating a job crash at a specific table write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from strayscope.sources.stored import StoredTable


class SimulatedFailure(Exception):
    pass


@contextmanager
def stop_at_write(
    table: str, after: int = 0, once_written: bool = False
) -> Iterator[None]:
    """Allow ``after`` writes to ``table``, then raise ``SimulatedFailure`` on the next one.

    The failure is raised before that write commits, or just after it if ``once_written`` is true.
    """
    original_commit = StoredTable._commit
    write_counter = count()

    def commit_with_injected_failure(self, *args):
        should_fail = self.path.endswith(f"/{table}") and next(write_counter) == after
        if once_written or not should_fail:
            original_commit(self, *args)
        if should_fail:
            raise SimulatedFailure("stopped on purpose")

    with mock.patch.object(StoredTable, "_commit", commit_with_injected_failure):
        yield
