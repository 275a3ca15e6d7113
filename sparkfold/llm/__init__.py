"""Operators that prepare text, chat and vector data for language-model training."""
