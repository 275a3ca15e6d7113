"""Readers and writers for the library's inputs and outputs."""

from sparkfold.sources.tables import read_table, table_path
