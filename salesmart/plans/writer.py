"""One writer at a time on a warehouse.

A writer creates the file ``writer.lock`` in the warehouse and renews it while
it works.  Others wait.  A lock that nobody has renewed for the length of a
lease belongs to a writer that died, and the next one takes over.  Only the
waiting writer's own clock counts, so clocks need not agree.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from salesmart.plans.warehouse import Warehouse
from salesmart.sources.folders import hadoop_path, set_aside

LOCK = "writer.lock"
LEASE_SECONDS = 60.0
#: Where a file system lets two writers create one file, the later one holds after this time.
SETTLE_SECONDS = 0.2


def _write(wh: Warehouse, text: str, overwrite: bool) -> bool:
    path, fs = hadoop_path(wh.spark, wh.path(LOCK))
    try:
        out = fs.create(path, overwrite)
    except Exception:
        if not fs.exists(path):
            raise
        return False
    out.write(bytearray(text.encode()))
    out.close()
    return True


def _read(wh: Warehouse) -> str | None:
    """Text of the lock: its holder and how often it was renewed."""
    path, fs = hadoop_path(wh.spark, wh.path(LOCK))
    if not fs.exists(path):
        return None
    try:
        source = fs.open(path)
        text = bytes(source.readNBytes(1000)).decode()
        source.close()
        return text
    except Exception:
        # Renewed or released between the two calls.
        return ""


def _acquire(wh: Warehouse, holder: str, lease: float) -> None:
    seen, since = None, time.monotonic()
    while True:
        found = _read(wh)
        if found is None and _write(wh, f"{holder} 0", overwrite=False):
            time.sleep(SETTLE_SECONDS)
            if (_read(wh) or "").startswith(holder):
                return
        if found != seen:
            seen, since = found, time.monotonic()
        elif found is not None and time.monotonic() - since > lease:
            set_aside(wh.spark, wh.path(LOCK))
        time.sleep(min(1.0, lease / 10))


@contextmanager
def single_writer(wh: Warehouse, lease: float = LEASE_SECONDS) -> Iterator[None]:
    """Hold the warehouse for writing; waits while another writer is alive."""
    holder, done = uuid.uuid4().hex, threading.Event()
    _acquire(wh, holder, lease)

    def renew() -> None:
        times = 0
        while not done.wait(lease / 5):
            times += 1
            _write(wh, f"{holder} {times}", overwrite=True)

    renewing = threading.Thread(target=renew, daemon=True)
    renewing.start()
    try:
        yield
    finally:
        done.set()
        renewing.join()
        if (_read(wh) or "").startswith(holder):
            path, fs = hadoop_path(wh.spark, wh.path(LOCK))
            fs.delete(path, False)
