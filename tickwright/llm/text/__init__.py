"""Shared utilities for corpus operators: text blocks, words, term counts and byte spans."""
