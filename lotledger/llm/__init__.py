"""Operators that turn raw documents, pages and embeddings into training data for language models.

All operators follow the same conventions. Column names are passed as arguments. An operator that adds
columns overwrites input columns of the same name and passes the rest through; one that returns a new table
ignores them. Null text is treated as empty, and empty input produces an empty result with the usual schema.
"""
