"""Prepare text corpora for language-model training: filter, deduplicate, score and tokenize."""
