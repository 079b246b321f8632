"""Readers and writers: input tables, review exports, page files, stored tables and saved models."""
