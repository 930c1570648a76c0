"""Batch jobs. Each job reads its input, writes to the lake and returns a run report."""
