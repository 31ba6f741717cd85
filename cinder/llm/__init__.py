"""Preparation of text corpora for training: cleaning, de-duplication, scoring and mixing."""
