"""Predefined queries, each taking a SparkSession and a folder of exported tables.

The folder contains `<table>.parquet` files or directories and is never modified. Queries that run a
job use a working copy in the shared scratch folder and return the results read back from it.

Each module has a matching `<module>_sql` with equivalent DuckDB SQL, used as the reference in tests.
"""

from datetime import datetime

# Default run time for queries that need one, fixed so that results are reproducible.
AS_OF = datetime(2024, 6, 1, 9, 5)
