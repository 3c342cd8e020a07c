"""Readers of landed feeds and payloads, and table sinks."""
