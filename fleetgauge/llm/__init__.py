"""Text corpus preparation for language model training: filtering, deduplication and packaging.

Operators take a DataFrame with a ``text`` column, plus an integer ``doc_id`` if they compare
documents. Other columns pass through unless overwritten by an output column of the same name.
"""
