"""The event model: schemas, constants and row-level transforms shared by batch and streaming jobs."""
