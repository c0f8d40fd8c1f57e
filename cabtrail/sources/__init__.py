"""Readers, writers and lookup loaders; the only modules that take paths."""
