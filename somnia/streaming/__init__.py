"""Structured Streaming jobs: topic archive, scoring, latest-row upserts.

Each job reads a stream source folder (or a Kafka topic), writes to a sink
folder and keeps its checkpoint beside the sink, so a stopped job resumes
where it left off without losing or repeating records.
"""
