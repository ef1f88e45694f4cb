"""Operators that prepare text corpora and embeddings for language model training.

Nothing else in the library imports this subpackage. Its operators follow these conventions:

* Column names are passed as arguments. An operator that adds columns preserves the existing ones,
  overwriting any that share a name with an output column. Other columns never affect the result,
  regardless of their names.
* Null text is treated as an empty string, and text is never truncated.
* An empty input DataFrame produces an empty result with the usual schema.

Each operator's docstring describes how it handles null ids, duplicate rows and ties.
"""
