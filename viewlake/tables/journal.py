"""Per-table write-ahead journal that tracks applied inputs and the pending change."""

import json
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import SparkSession

from viewlake import storage


class Change(NamedTuple):
    """Identifies an input by its source and an increasing per-source sequence number, such as a micro-batch id."""

    source: str
    number: int = 0


class Journal:
    """Persists state as a small versioned JSON document, alternating between two files.

    A crash can corrupt only the file being written, and the other still holds the previous state.
    This avoids the need for an atomic rename, which object stores lack.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = [f"{folder}/journal-{slot}.json" for slot in range(2)]
        states = [{"version": 0, "applied": {}, "pending": None}]
        for path in self._files:
            with suppress(json.JSONDecodeError):
                states.append(json.loads(storage.read_text(spark, path) or ""))
        self._state = max(states, key=lambda state: state["version"])

    @property
    def pending(self) -> dict | None:
        return self._state["pending"]

    @property
    def tallies(self) -> dict[str, int]:
        return self._state.get("tallies", {})

    def has_applied_any(self) -> bool:
        return bool(self._state["applied"])

    def has_applied(self, change: Change) -> bool:
        return self._state["applied"].get(change.source, -1) >= change.number

    def save(
        self, pending: dict | None, applied: Change | None = None, **tallies: int
    ) -> None:
        """Atomically record the pending change, any newly applied input, and updated counters."""
        state = {
            "version": self._state["version"] + 1,
            "applied": self._state["applied"] | dict([applied] if applied else []),
            "pending": pending,
            "tallies": self.tallies | tallies,
        }
        storage.write_text(
            self._spark, self._files[state["version"] % 2], json.dumps(state)
        )
        self._state = state
