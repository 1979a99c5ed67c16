"""Cleaning rules for each raw feed, shared by batch and streaming jobs."""
