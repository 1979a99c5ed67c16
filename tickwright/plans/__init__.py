"""Predefined queries over an archive of recorded feeds.

A plan is a function of `(spark, data_dir)` that applies library code to the archive's tables and
returns a DataFrame. A plan that writes or streams uses a new folder in the shared work directory,
with folder-backed topics and indexes, and returns the output read back from there.

If a plan can be expressed in SQL, an equivalent DuckDB query of the same name is stored in its package.
"""

from datetime import date

# The archive's last trading day, which plans use as the default current date.
TODAY = date(2023, 12, 15)
