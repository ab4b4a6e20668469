"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. All operators handle edge cases alike:

- Null text is treated as empty. A very long text is processed in full, by one task at a time.
- Rows with a null id are dropped. Rows with the same id are deduplicated, keeping the row with the
  smallest text.
- Other columns are ignored. Operators that return documents pass them through, unless an output
  column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
