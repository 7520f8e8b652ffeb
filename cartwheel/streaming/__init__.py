"""Structured Streaming jobs: raw ingestion, staging refresh and live daily sales.

Every job uses ``foreachBatch`` and writes each micro-batch's output into a
folder named after the batch id, replacing it on a retry, so a replayed batch
leaves the same result and a restart from the checkpoint resumes cleanly.
"""
