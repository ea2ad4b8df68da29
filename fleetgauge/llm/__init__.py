"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

The operators take a `documents` DataFrame with at least the columns `doc_id` (an integer) and `text`.
"""
