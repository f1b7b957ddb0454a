"""quarry: PySpark jobs for applied data science on large tables and streams.

Every public function takes and returns Spark DataFrames (or writes tables and
returns them read back).  Work is expressed with the DataFrame API so that
Catalyst prunes columns, pushes filters into the Parquet scans and plans the
shuffles; Python runs inside tasks only where a recurrence or a numeric
routine cannot be written as a column expression.

Sub-packages:

* ``sources``   - table schemas, readers and sinks (Parquet, text, CSV, JDBC)
* ``functions`` - column-expression helpers and small numeric routines
* ``operators`` - reusable relational and statistical building blocks
* ``plans``     - the domain jobs (credit, retail, series, text, news, places)
* ``streaming`` - Structured Streaming jobs
"""

__version__ = "0.1.0"
