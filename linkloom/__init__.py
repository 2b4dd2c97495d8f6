"""Analytics for large directed follower graphs, written as Spark DataFrame jobs.

Throughout the package, edge tables have the columns ``src`` and ``dst`` (``src`` follows
``dst``) and per-account tables are keyed by ``id``. Edge tables are multisets: duplicate edges and
self-loops are included unless a function documents otherwise.
"""

__version__ = "0.1.0"
