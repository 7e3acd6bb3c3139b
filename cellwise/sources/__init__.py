"""Readers and writers: raw tables, CSV drops, message logs and derived tables."""
