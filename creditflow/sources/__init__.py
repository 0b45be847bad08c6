"""Readers, writers and codecs at the edge of the pipeline."""
