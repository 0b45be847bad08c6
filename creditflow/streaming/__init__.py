"""Structured Streaming: the push consumer and streaming reports."""
