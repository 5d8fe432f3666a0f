"""Memoization of column expressions for reuse across query plans."""

from functools import lru_cache

# Each operator in an expression costs a JVM call, and streaming replans every micro-batch.
# Columns are not bound to a DataFrame or session, so those built from plain values can be cached.
memoize = lru_cache(maxsize=64)
