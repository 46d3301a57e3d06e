"""Readers and writers for tables, raw input files and job outputs."""
