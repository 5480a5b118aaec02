"""Continuously updated studies over arriving records (Structured Streaming)."""
