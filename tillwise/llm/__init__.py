"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``text`` column and, for operators that compare rows, an integer ``doc_id``. Unless
documented otherwise, operators handle edge cases as follows:

- Each input row produces one output row, so duplicate rows get identical results and empty input gives empty output.
- Input columns pass through regardless of name or value, but a result column overwrites one with the same name.
- Null text is treated as an empty string, and long text is never truncated.
"""
