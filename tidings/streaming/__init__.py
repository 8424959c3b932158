"""Structured Streaming jobs: alert streams (per batch or by event time),
country counts, log landing and feed ingestion on arrival, each writing one
folder per micro-batch and resuming from its checkpoint."""
