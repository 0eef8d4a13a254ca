"""Operators for building language-model training corpora; nothing else in tidyfeed imports them."""
