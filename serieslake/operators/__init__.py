"""Generic DataFrame transformations, independent of the site and series domain.

Each is designed for skewed input, where one key may account for a large share of all rows.
"""
