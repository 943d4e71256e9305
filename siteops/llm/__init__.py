"""Operators for preparing a document corpus as training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. A *report* has
one row per input row, with ``doc_id`` and the operator's own columns. A *filter* or *rewrite*
returns exactly the input columns, regardless of their names. Null text is treated as empty.

Intermediate results are written to ``spark.checkpoint.dir``, so they survive executor loss.
Those that are about as large as the corpus are deleted as soon as their operator finishes.

The rest of the library doesn't depend on this package.
"""
