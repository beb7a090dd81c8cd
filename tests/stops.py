"""Fault injection helpers for testing crash recovery."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from tests.builders import local_path


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def crash_at(
    target: object, func_name: str, after: bool = False
) -> AbstractContextManager:
    """Patch a module or class function to raise SimulatedCrash before it runs, or afterwards if `after` is set."""
    original = getattr(target, func_name)

    def raise_crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    return patch.object(target, func_name, raise_crash)


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete a streaming checkpoint's latest commit, simulating a crash between writing a batch and committing it."""
    commits_dir = local_path(checkpoint_dir) / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
