"""Lease-based file lock that prevents concurrent job runs on the same tables."""

import posixpath
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from farehouse.sources.storage import Storage

LEASE_SECONDS = 120


class RunInProgressError(RuntimeError):
    """Raised when another run holds the lock."""


@contextmanager
def exclusive_run(
    storage: Storage, folder: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold the lock in ``folder`` for the duration of the block, or raise :class:`RunInProgressError`.

    Each run writes its own lock file before checking for others, so if two start together at most one proceeds.
    A heartbeat thread renews the lease. A killed run's lock file is ignored once its lease expires.
    """
    with storage.temporary_path(folder) as lock_file:
        storage.write_text(lock_file, "")
        lock_mtimes = storage.modified_times(folder)
        now = lock_mtimes.pop(posixpath.basename(lock_file))
        if any(now - renewed_at < lease_seconds for renewed_at in lock_mtimes.values()):
            raise RunInProgressError(f"Another run is active; see {folder}")

        stop_event = threading.Event()

        def renew_lease() -> None:
            while not stop_event.wait(lease_seconds / 4):
                storage.write_text(lock_file, "")

        heartbeat = threading.Thread(target=renew_lease, daemon=True)
        heartbeat.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.join()
