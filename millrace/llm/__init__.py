"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of documents with the columns ``doc_id`` (bigint), ``text`` and, where documented,
``source``. To avoid name collisions between input and output columns, operators follow one of two contracts:

* Reports return ``doc_id`` plus their own result columns and ignore any extra input columns.
* Transforms (``drop_...``, ``remove_...``, ``resample``) return exactly the input columns.

All operators return an empty DataFrame for empty input. ``jobs`` applies each operator to a folder of tables.
"""
