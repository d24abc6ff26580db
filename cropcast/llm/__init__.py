"""Preparing documents for language-model training: filters, de-duplication, tokens, search."""
