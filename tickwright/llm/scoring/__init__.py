"""Token counting and document scoring with language models trained on the corpus."""
