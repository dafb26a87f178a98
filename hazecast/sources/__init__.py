"""Readers of landed and stored tables, payload decoding, and writers."""
