"""Text preprocessing for language-model training: filter, deduplicate, tokenize, pack and shard a corpus.

The operators read documents with the columns `doc_id` and `text`; some also use `lang` or `source`. They
share these conventions:

- Null text is treated as empty, and text is never truncated.
- `doc_id` may be null or duplicated. Each row is processed independently.
- Result columns overwrite passthrough columns of the same name.
- Empty input produces an empty result.

Nothing else in the library depends on this package.
"""
