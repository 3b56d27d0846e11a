"""Prepare a text corpus for language model training: extract, clean, deduplicate, pack, store.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- ids may be null or duplicated; where order matters, null ids sort last and a hash of the text
  breaks ties, so results do not depend on row order or partitioning;
- empty input produces an empty result with the usual schema;
- extra columns may have any name. An operator that adds columns overwrites existing columns with
  the same names and passes the others through unchanged.
"""
