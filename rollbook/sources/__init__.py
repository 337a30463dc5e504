"""Readers for tables, folders of files and CSV, plus page decoders."""
