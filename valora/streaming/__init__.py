"""Structured Streaming versions of the register upsert and history append."""
