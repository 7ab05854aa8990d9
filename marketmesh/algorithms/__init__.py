"""Iterative algorithms over the interaction graph."""
