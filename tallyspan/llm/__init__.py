"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id BIGINT` and `text STRING`, read only the columns they
specify, and define their own output columns. Nothing else in the library depends on this package.
"""
