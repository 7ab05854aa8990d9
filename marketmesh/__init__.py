"""Graph and time-window analytics for marketplace interaction events, on Spark."""

__version__ = "0.2.0"
