"""Readers for the corpus tables and text files, the word-count sink, versioned tables."""
