"""Readers: the shop's tables, text files and topic-shaped feeds."""
