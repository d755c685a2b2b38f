"""Readers and writers for input tables, the lake, the serving table, CSV archives and databases."""
