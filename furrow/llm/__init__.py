"""Operators for preparing language-model training data: near duplicates, language, secrets, mixing, packing."""
