"""Operators for preparing text corpora: tokenizing, filtering, deduplicating and redacting
documents."""
