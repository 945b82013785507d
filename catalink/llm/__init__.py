"""Preparing text corpora for language-model training: duplicates, languages, tokens and mixes."""
