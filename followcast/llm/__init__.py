"""Operators that prepare training text for language models: filter, deduplicate, encode, pack and search."""
