"""Reusable DataFrame transformations with no hard-coded datasets or paths."""
