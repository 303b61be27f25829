"""Structured Streaming: the ingest stream, its sinks and windowed aggregates.

The same decoding operators as the batch jobs run on the streaming
DataFrame; only sources, sinks and triggers differ.
"""
