"""Readers and writers: raw tables, folder trees, archives, CSV text and stored tables."""
