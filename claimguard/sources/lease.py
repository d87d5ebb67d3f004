"""A lease on a folder, so that one writer at a time changes what it holds."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from claimguard.sources.store import create_file, delete_own_file, list_names, modified_at

PREFIX = "_lease-"
# A writer that has not finished by then is taken for dead.
LEASE_SECONDS = 900


class LeaseHeld(RuntimeError):
    """Another writer holds the lease."""


@contextmanager
def lease(spark: SparkSession, folder: str, seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Hold the folder's only lease; raises LeaseHeld while another writer has it.

    Leases are numbered files, of which the newest counts until its writer
    removes it or ``seconds`` are over.  A dead writer's lease is taken over by
    creating the next number, which works for one of several that try.  The files
    of dead writers stay; they are a few bytes each.
    """
    base = folder.rstrip("/")
    taken = [n for n in list_names(spark, base) if n.startswith(PREFIX)]
    number = 0
    if taken:
        since = modified_at(spark, f"{base}/{taken[-1]}")
        if since is None or time.time() < since + seconds:
            raise LeaseHeld(f"another writer holds {base}")
        number = int(taken[-1].removeprefix(PREFIX)) + 1
    own = f"{base}/{PREFIX}{number:09d}"
    if not create_file(spark, own, uuid.uuid4().hex):
        raise LeaseHeld(f"another writer holds {base}")
    try:
        yield
    finally:
        delete_own_file(spark, own)
