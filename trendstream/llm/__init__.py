"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization."""
