"""Reusable DataFrame transformations that accept any DataFrame with the required columns, regardless of source.

Most are lazy. Those that reuse an intermediate result or need its size materialise it eagerly through
``hailstone.scratch``.
"""
