"""Storage layer: atomically published tables and scratch space on shared storage."""
