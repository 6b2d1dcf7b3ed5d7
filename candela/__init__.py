"""candela: daily stock bars on Spark.

Validate landed open/high/low/close/volume bars and log the rejects, keep a
price table free of duplicate keys, compute moving averages and a snapshot of
technical features per stock, and fit linear models of the next close and the
next return. Every step is a DataFrame transformation, so the same code runs
on a laptop and on a cluster.
"""

__version__ = "0.1.0"
