"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` column and a `text` column, and follow these
conventions:

- Null text is treated as an empty string, and an empty input produces an empty result.
- A document is identified by the composite key of id and text. Duplicate rows each produce the same
  result, and rows that share only an id are separate documents. Null ids are preserved.
- Columns that an operator does not reference are never read. A result column added to the input
  replaces any existing column of the same name.
- Texts are processed in full, regardless of length.

`chat` and `repair` operate on conversation turns instead; see `conversations` for their rules.
"""
