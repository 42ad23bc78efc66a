"""Operators that prepare a text corpus for training language models.

Each operator is a DataFrame transformation in its own module. ``queries`` applies them to the
tables in an input directory. The rest of the library doesn't depend on this package.
"""
