"""Composite batch jobs that read and write the pipeline's tables."""
