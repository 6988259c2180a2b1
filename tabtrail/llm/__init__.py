"""Operators that turn web pages and documents into training data for language models.

A *corpus* is a DataFrame with a string column ``text`` and, where documents are compared or
labelled, an integer column ``doc_id``. Unless documented otherwise, all operators handle edge
cases the same way:

- Null text is treated as an empty string. Long text is never truncated.
- ``with_...`` functions return one row per input row, including duplicate rows and rows with a
  null or non-unique ``doc_id``. Empty input gives an empty DataFrame with the same schema.
- Other columns pass through unchanged, but are overwritten if named like an output column.

The rest of the library doesn't depend on this subpackage.
"""
