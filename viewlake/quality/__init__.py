"""Data quality: rule evaluation, quarantine, dead letters, profiling and health monitoring."""
