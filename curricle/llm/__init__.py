"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with `doc_id` and `text` columns and handle edge cases consistently:

- Null text is treated as an empty string, and text is always processed in full.
- A document is identified by its `doc_id` and text together. Null ids are valid, different texts with the same id
  are separate documents, and each duplicate row gets its own copy of the result.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result. Operators that add columns pass them through, overwriting any of the same name.
"""
