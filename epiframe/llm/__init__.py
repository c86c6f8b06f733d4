"""Operators that prepare large text and vector corpora for model training."""
