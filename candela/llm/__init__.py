"""Operators that prepare text for language-model training: filters, deduplication, encodings and archives."""
