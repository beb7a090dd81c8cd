"""Column expressions that never raise on invalid values and do not depend on the session time zone."""
