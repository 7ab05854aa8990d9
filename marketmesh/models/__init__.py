"""Models trained on the event archive."""
