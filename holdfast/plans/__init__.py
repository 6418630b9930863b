"""Batch jobs that compose operators and control which results are persisted and where."""
