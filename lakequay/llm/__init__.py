"""Operators that prepare a corpus of documents for training a language model.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and process each
text without truncation. Unless documented otherwise, they follow these conventions.

* All input rows and columns are preserved, and results are added in a single column named by the
  ``output`` argument. An existing column with that name is overwritten; no other name can collide.
* Null text is treated as an empty string.
* A null ``doc_id`` sorts last.
* Rows that share a ``doc_id``, including null, are treated as one document for counting and
  ranking. Each row still gets the result for its own text, so duplicate rows get identical results.
* Empty input produces an empty result with the usual schema.
"""
