"""Batch jobs that read from input paths, write outputs and report run results."""
