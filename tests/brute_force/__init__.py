"""Row-by-row, standard-library reference implementations of queries that SQL cannot express.

Each function is named after its query, takes the loaded tables and produces the expected rows.
"""
