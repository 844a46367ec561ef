"""Corpus preparation for language-model training: tokenising, deduplicating, scanning, packing.

Text operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Vector operators
take one with an integer ``vec_id`` and a numeric array ``embedding``. All share this contract:

* Empty input produces an empty result with the usual schema.
* Texts are never truncated, regardless of length.
* Rows with a null id cannot be referenced, so they are never compared with other rows.
* Extra input columns are allowed and can have any name. Operators that return their input rows
  preserve these columns, overwriting only those that share a name with an output column.

Nothing else in the library imports this subpackage.
"""
