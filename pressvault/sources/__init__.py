"""Readers and writers: input tables, plain files and web archives."""
