"""Batch jobs that persist their results. Jobs write through a ``Change``, so their tables are committed atomically."""
