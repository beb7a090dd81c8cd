"""Exports for downstream consumers: JSON Lines, keyed records, CSV, warehouse loads and masked views."""
