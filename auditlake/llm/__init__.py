"""Operators that prepare text for training language models.

Documents are rows with `doc_id` and `text` columns; null text is treated as empty. Reporting
operators return new tables and ignore other columns. Operators that filter or rewrite documents
preserve all other columns, regardless of name. Nothing else in the library depends on this package.
"""
