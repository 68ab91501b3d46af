"""Prepare text for language model training: extract, label, filter, deduplicate, tokenize and shard.

Operators take a DataFrame with a `text` column, plus an integer `doc_id` for cross-row operations.
Most return the input with result columns appended. A result column replaces any input column of
the same name; no other column names are reserved. The `jobs` module runs each operator on a
directory of tables. Nothing else in the library depends on this package.
"""
