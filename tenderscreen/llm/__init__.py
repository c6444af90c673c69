"""Prepare a text corpus for training language models: label, filter, deduplicate and pack it.

Documents are rows with a ``doc_id`` and a ``text``. Unless its docstring says otherwise, an
operator handles edge cases as follows:

- It preserves all input rows and columns and appends its own columns. An output column replaces an
  input column of the same name; no other names can collide. Empty input gives an empty result.
- A document is identified by its id and text. Rows that match on both count as one document, and
  each receives the same result. Rows that share only the id are different documents.
- A null id is a valid id and sorts last. Documents with the same id are ordered by a hash of their
  text, so tie-breaking is deterministic.
- Texts are not truncated. Task memory is proportional to the longest text.
"""
