"""Batch jobs that take explicit inputs and output locations and are safe to rerun."""
