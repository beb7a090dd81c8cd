"""Viewlake: a clickstream lake for video playback events, built on PySpark."""

from viewlake.lake import Lake
from viewlake.session import build_session

__all__ = ["Lake", "build_session"]
