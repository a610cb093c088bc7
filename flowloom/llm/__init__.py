"""Text corpus preparation for language model training. Nothing else in the library imports this.

A document table has an integer `doc_id` and a `text` column. All operators follow these conventions:

- Null text is treated as empty, and texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns do not affect an operator. One that adds columns to its input overwrites input
  columns of the same name and preserves all others.
- A `doc_id` identifies one text, so rows that share one are duplicates of the same document. Each
  operator documents how it handles duplicates and rows with a null ID.
"""
