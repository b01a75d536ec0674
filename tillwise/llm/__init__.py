"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- A null ``doc_id`` is allowed and sorts last.
- Every input row produces a result, so duplicate rows produce duplicate results.
- Empty input produces an empty result with the usual schema.
- Reports ignore extra columns, and filters pass them through, regardless of their names.

Nothing else in the library depends on this package.
"""
