"""Structured Streaming ingest: micro-batches from a topic into files or tables."""

from flowetl.streaming.ingest import IngestJob, run_to_completion

__all__ = ["IngestJob", "run_to_completion"]
