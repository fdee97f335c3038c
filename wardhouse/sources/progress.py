"""File-based coordination between runs: per-day load status and a single-writer lease."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from wardhouse.days import Days, day_range, get_consecutive_ranges
from wardhouse.errors import WarehouseLockedError
from wardhouse.sources.filesystem import Location

STARTED = "started"
FINISHED = "finished"
STALE = "stale"

LEASE_SECONDS = 120.0


class LoadJournal:
    """Tracks which days of a table are loaded, including empty days, and which need reloading.

    Each entry is an empty file named ``<sequence>_<state>_<first day>_<last day>``, so it cannot be
    partially written. The latest entry covering a day determines its state.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def states(self) -> dict[date, str]:
        """Map each day that has an entry to ``STARTED``, ``FINISHED`` or ``STALE``."""
        states: dict[date, str] = {}
        for entry in self.folder.names():
            _, state, start, end = entry.split("_")
            states.update(dict.fromkeys(day_range(start, end), state))
        return states

    def unfinished(self, days: Days) -> list[date]:
        """Return the sorted subset of ``days`` that are stale or never finished loading."""
        states = self.states()
        return sorted(day for day in days if states.get(day) != FINISHED)

    def finished(self) -> list[date]:
        """Return the sorted days that are loaded and up to date."""
        return sorted(day for day, state in self.states().items() if state == FINISHED)

    def stale(self) -> list[date]:
        """Return the sorted days whose input has changed since they were loaded."""
        return sorted(day for day, state in self.states().items() if state == STALE)

    def begin(self, days: Days) -> None:
        """Record the start of a load of new ``days``, so a later run may overwrite its rows."""
        self._add(days, STARTED)

    def mark(self, days: Days, state: str) -> None:
        """Append entries marking ``days`` as ``FINISHED`` or ``STALE``."""
        self._add(days, state)

    def outdate(self, is_affected: Callable[[date], bool]) -> None:
        """Mark finished days matching ``is_affected`` as stale. Other days are left unchanged."""
        if days := list(filter(is_affected, self.finished())):
            self.mark(days, STALE)

    def _add(self, days: Days, state: str) -> None:
        for seq, (start, end) in enumerate(
            get_consecutive_ranges(days), start=len(self.folder.names())
        ):
            (self.folder / f"{seq:08}_{state}_{start}_{end}").create_marker()


@contextmanager
def writer_lease(folder: Location, seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Hold an exclusive write lease for the ``with`` block, or raise ``WarehouseLockedError``.

    The holder periodically renews a numbered lease file and deletes it on exit. A killed run's
    lease expires after ``seconds`` and is then ignored, so no manual cleanup is needed.
    """
    existing_leases = folder.names()
    lease = folder / f"{max(map(int, existing_leases), default=-1) + 1:08}"
    is_held = bool(existing_leases) and not (
        folder / existing_leases[-1]
    ).is_older_than(seconds)
    if is_held or not lease.create_marker():
        raise WarehouseLockedError(
            f"another run holds the lease in {folder.path}; "
            f"if that run was killed, its lease expires within {seconds:.0f} seconds"
        )

    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(seconds / 4):
            lease.touch()

    renewal_thread = threading.Thread(
        target=renew_lease, name="lease-renewal", daemon=True
    )
    renewal_thread.start()
    try:
        yield
    finally:
        released.set()
        renewal_thread.join()
        lease.remove_marker()
