"""Readers and writers: feed tables, JSON files, queued messages and versioned storage."""
