"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` (an integer) and ``text``; some operators also read ``lang`` or ``source``.
Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is always processed in full.
- A null ``doc_id``, ``lang`` or ``source`` is treated as a regular value.
- Duplicate rows are treated as separate documents with identical text.
- Extra columns are ignored, or passed through unchanged when documents are returned, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
