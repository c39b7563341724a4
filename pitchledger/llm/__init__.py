"""Text corpus preparation for language model training: filtering, deduplication and mixing.

Operators take a DataFrame with ``doc_id`` and ``text``. Annotation operators preserve other columns
and overwrite any that share a name with an output column; all other operators ignore extra columns.
"""
