"""Operators that turn a crawl of documents into language-model training data."""
