"""Operators of a text-corpus pipeline: sharding, tokenizing, dedup, filters, archives."""
