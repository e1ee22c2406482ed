"""Preparing training text for language models: deduplication, filtering, scoring, search."""
