"""Text preprocessing for LLM training: filtering, deduplication, formatting and packing.

Operators are DataFrame transformations, and ``queries`` runs them on stored tables. Unless
documented otherwise, they handle edge cases as follows:

* Null text is treated as an empty string, and an empty table produces an empty result.
* ``doc_id`` may be null or duplicated. Every input row is processed; null IDs sort last, and rows
  with the same ID are distinguished by a hash of their text.
* Columns that an operator does not reference are never read, regardless of their names. Filters
  pass them through unchanged.
"""
