"""Lease-based mutual exclusion between jobs, using claim files in a shared directory."""

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from reelwise.sources.filesystem import SharedPath

# Lease TTL. A live holder renews its claim well before expiry; a crashed holder's claim expires.
LEASE_SECONDS = 120.0


@contextmanager
def lease(folder: SharedPath, seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Block until the lease on ``folder`` is acquired, and hold it until the context exits.

    A job creates a claim file and then checks for competing claims. If two jobs race, at least one
    sees the other and backs off. Each job deletes only its own claims.
    """
    while True:
        claim = _create_claim(folder, seconds)
        if _list_active_claims(folder) == [claim]:
            break
        (folder / claim).remove()
        time.sleep(random.uniform(0.02, 0.2))

    stop_event = threading.Event()

    def renew() -> None:
        nonlocal claim
        while not stop_event.wait(seconds / 4):
            previous_claim, claim = claim, _create_claim(folder, seconds)
            (folder / previous_claim).remove()

    renewal_thread = threading.Thread(target=renew, daemon=True)
    renewal_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        renewal_thread.join()
        (folder / claim).remove()


def _create_claim(folder: SharedPath, seconds: float) -> str:
    name = f"{time.time() + seconds:.3f}_{uuid.uuid4().hex}.claim"
    (folder / name).create_text("")
    return name


def _list_active_claims(folder: SharedPath) -> list[str]:
    claims = [name for name in folder.names() if name.endswith(".claim")]
    return [name for name in claims if float(name.partition("_")[0]) > time.time()]
