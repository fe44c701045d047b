"""Entry points that run each job and report against a directory of input tables.

Each public function takes `(spark, data_dir)` and returns a DataFrame. Functions that write use a
new scratch store and never modify the input directory. Each module has a `*_sql.py` counterpart
with equivalent DuckDB SQL, and the tests compare the results of the two.
"""

from datetime import datetime

# Fixed run timestamp, so that results are reproducible.
RUN_TIME = datetime(2025, 4, 1)
