"""Preparation of text corpora for language-model training: language, quality, copies, mixing, tokens."""
