"""PySpark sales and inventory analytics for marketplace sellers.

``functions`` provides column expressions, ``sources`` reads and writes tables, ``operators``
transforms DataFrames, ``plans`` and ``streaming`` contain the jobs that persist results, ``models``
trains on historical data, and ``queries`` runs each of them against a directory of input tables.
"""

__version__ = "0.1.0"
