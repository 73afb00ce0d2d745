"""Relational building blocks: collapses, pivots, ranks, checks and fits."""
