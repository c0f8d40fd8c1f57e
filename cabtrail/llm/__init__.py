"""Operators of a text-corpus pipeline: tokens, shards, quality, toxicity, duplicates, benchmark leaks, personal data."""
