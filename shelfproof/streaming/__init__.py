"""Structured Streaming jobs for the two input feeds: form submissions and copy edits.

Both feeds have at-least-once delivery, and events from offline desks can arrive days or years late.
Late data must not be dropped, so there are no watermarks; state is kept in RocksDB and in tables.
"""
