"""Stateless DataFrame transformations that make no service calls."""
