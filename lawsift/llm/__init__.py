"""Preparation of language-model training text: archives, filters, de-duplication, packing."""
