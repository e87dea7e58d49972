"""Operators that prepare a text corpus for training a language model.

All operators take a DataFrame of documents with `doc_id` and `text` columns and follow these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- `doc_id` is a passthrough column, so it may be null or duplicated: every input row is a separate document.
- Reporting operators return `doc_id` and their own output columns. Filtering operators preserve the input schema.
  Other columns are never read, so their names cannot collide.
- Empty input produces an empty result with the usual schema.
"""
