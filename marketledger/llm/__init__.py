"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``,
``html``). Unless documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty, and texts are never truncated, regardless of length.
- Each input row produces one output row, including duplicate rows and rows with null ids.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored, regardless of their names. Operators that filter or resample
  documents pass them through unchanged.

Nothing else in the library depends on this package.
"""
