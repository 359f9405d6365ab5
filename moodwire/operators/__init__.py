"""Reusable DataFrame transforms that stay correct and balanced under key skew."""
