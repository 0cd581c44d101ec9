"""Preparation of language-model training data: filters, near duplicates, search, scoring, mixing and packing."""
