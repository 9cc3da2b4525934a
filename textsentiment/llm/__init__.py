"""Preparing text corpora for language-model training.

Operators over `documents` (doc_id, text, source), `labels`, `conversations` and
`embeddings` tables: near-duplicate removal, quality scoring and rules, token ids and
counts, packing, chat formatting, license scans and nearest-code search. Nothing else in
the library depends on this package.
"""
