"""Corpus preparation for LLM training: filtering, deduplication, metrics, mixing and sharding.

Operators take a DataFrame with an integer `doc_id` and a `text` column. Nothing else in the library depends on them.
"""
