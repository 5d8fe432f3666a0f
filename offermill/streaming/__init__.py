"""Structured Streaming transforms and the applications built from them."""
