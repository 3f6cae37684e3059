"""Text corpus preprocessing for language-model training.

Includes filtering (``toxicity``, ``quality``), deduplication (``exact_dedup``, ``line_dedup``,
``simhash``), tokenization (``token_counts``, ``byte_bpe``), ``mixing``, ``sharding`` and
``vector_search``. Nothing else in the library depends on this package.

All operators process full documents and treat null text as an empty string. Operators that add
columns overwrite input columns with the same names and pass all others through.
"""
