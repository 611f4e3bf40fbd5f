"""Reusable DataFrame transforms: typing, nesting, key picks, graph components."""
