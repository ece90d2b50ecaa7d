"""Operators for preparing language-model training data: deduplication, decontamination,
language labels, token counts, packing, sharding, secret scans, chat threads and vector search.

Nothing else in the library depends on this subpackage.
"""
