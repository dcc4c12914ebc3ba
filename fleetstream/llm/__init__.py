"""Operators for preparing text, vectors and web pages for model training."""
