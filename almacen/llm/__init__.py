"""Operators that prepare web-scale text, chats, pages and vectors for language-model training."""
