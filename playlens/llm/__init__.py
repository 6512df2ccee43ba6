"""Preparation of language-model training data: filtering, near duplicates, redaction, packing."""
