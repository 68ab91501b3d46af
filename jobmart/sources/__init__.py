"""Readers and writers: input tables, landed files, stored tables, the catalog and databases."""
