"""Built-in reports over a warehouse directory (see ``linkloom.sources.warehouse``).

Every public function takes ``(spark, warehouse)`` and returns a DataFrame. Intermediate tables are
written to scratch storage; use the jobs in ``linkloom.jobs`` to persist them to a directory of your
choice. Each ``*_SQL`` constant is a DuckDB reference query for the function above it, and the tests
compare their results.
"""
