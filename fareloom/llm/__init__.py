"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a ``text`` column and, where documented, an integer
``doc_id``, a ``lang`` and a ``source``. Operators that add columns preserve all rows and other
columns, overwriting any input column with the same name. Texts are never truncated, and empty
input produces an empty result. Vector operators take an ``embedding`` column instead. Nothing
else in the library depends on this package.
"""
