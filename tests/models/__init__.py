"""Brute-force reference implementations of the queries, written as row loops that share no code with the library.

Each model takes a `Tables` and yields the query's rows as tuples. It omits columns whose values are
unspecified, and normalizes JSON with unspecified formatting to `canonical` text.
"""
