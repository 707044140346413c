"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Unless documented otherwise, operators read the columns `doc_id` (an integer) and `text`, and follow these rules:

- Null text is treated as empty. Texts are processed whole, so task memory grows with the longest text.
- Each input row produces one output row. Rows with the same id and text are one document and get the same result.
- When the smallest id takes precedence, null ids sort last.
- Other columns pass through unchanged, unless a result column with the same name overwrites them.
- Empty input produces an empty table with the usual schema.
"""
