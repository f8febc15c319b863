"""Ready-made queries, each a function of a session and a folder of input tables.

A query that publishes something writes it to a new folder in the session's scratch space. The
``*_sql`` module beside each module states the same results in DuckDB SQL, for the tests.
"""
