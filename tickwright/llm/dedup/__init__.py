"""Cross-document text deduplication and benchmark decontamination."""
