"""Shared utilities for text operators: array kernels, worker helpers, block-wise joins and graph algorithms."""
