"""Structured Streaming versions of the daily batch jobs.

Each job takes streaming DataFrames and a warehouse, and returns writers that checkpoint to that warehouse.
The caller chooses the trigger: ``writer.start()`` to run indefinitely, or ``sinks.run_available_now``.
"""
