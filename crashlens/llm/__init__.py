"""Corpus operators for preparing language-model training data: each module holds one operator, ``queries`` its jobs over landed tables."""
