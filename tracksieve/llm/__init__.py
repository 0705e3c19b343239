"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. A documents table has an integer ``doc_id`` column and a
``text`` column. Unless documented otherwise, every operator handles edge cases as follows:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Text is never truncated, regardless of length.
- Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored, whatever their names. Filters pass them through unchanged.

Several operators scan their input more than once, and a retried task rescans its partition. The
input should therefore be a materialized table, or filters and projections of one.
"""
