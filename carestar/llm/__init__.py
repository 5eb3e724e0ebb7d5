"""Operators that prepare text for training language models: filters, scores, duplicates, mixing."""
