"""Operators that turn a table of documents into training data for a language model.

Every operator reads the columns ``doc_id`` and ``text``. Unless its docstring says otherwise:

- null text is treated as an empty string, and long text is never truncated;
- ``doc_id`` may be null or duplicated, and every input row produces its own output row;
- empty input produces an empty result with the usual schema;
- other columns never affect the result, regardless of their names and values. Reporting operators
  drop them, and operators that filter or rewrite documents pass them through unchanged.

Nothing else in the library imports this package.
"""
