"""Named queries on a lake snapshot, each a function of ``(spark, data_dir)``.

A plan reads the snapshot, applies operators, persists any reusable output and returns the
result. Unless a target is given, tables and files are written to a new folder under
``spark.checkpoint.dir``. The ``sql`` package contains the equivalent DuckDB queries.
"""

from datetime import datetime

# Default snapshot timestamp for plans. It is a fixed value so that their results are
# reproducible.
SNAPSHOT_TIME = datetime(2025, 3, 21, 4, 5, 6)
