"""Operators that prepare a corpus of `(doc_id, text, ...)` rows for training language models."""
