"""Text preprocessing for language-model training: filtering, deduplication, scanning, encoding and packing.

Document operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently:

* Null text is treated as an empty string, and input text is never truncated.
* Null or duplicate ``doc_id`` values are preserved: every input row has its own result.
* Empty input produces an empty result with the same output schema.
* Other columns are ignored, regardless of name. Functions that filter or rewrite documents
  pass them through unchanged.
"""
