"""Text preprocessing for language-model training: filtering, deduplication, redaction, tokenization and packing.

Operators select only the columns they need, so extra input columns never cause name collisions. Empty input
produces an empty result. Nothing else in the library depends on this package.
"""
