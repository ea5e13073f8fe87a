"""Rampwatch: find, rank and explain operationally difficult departures with Spark."""

__version__ = "0.1.0"
