"""Warehouse jobs, grouped by subject area.

Each job has an entry point `(spark, source, ...)` that reads raw inputs from the `source` directory and returns
the job's result. Jobs that write tables also take `output`, the warehouse directory. Rerunning a streaming job
with the same `output` resumes it; without `output` it starts afresh in the shared scratch space.
Pass `lines` or `dimensions` to use an order-line fact table or dimension tables maintained by another process.

Each subject area's `sql` module provides plain SQL reference implementations for the tests.
"""
