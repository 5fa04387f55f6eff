"""Prepare text for language model training: filter, deduplicate, redact, score, mix and format."""
