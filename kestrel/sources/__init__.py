"""Readers and writers: text folders, CSV, JSON strings and document collections."""
