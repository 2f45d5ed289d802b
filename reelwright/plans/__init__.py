"""Batch jobs that read sources, apply operators, write outputs and record a run log."""
