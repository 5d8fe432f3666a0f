"""Seeded fault injection: row sampling, corruption rules and the ground-truth log."""
