"""tablelens: PySpark jobs that take wide, messy tables from first look to scored predictions.

Modules:

* ``sources``   - reading and writing tables (Parquet, CSV, manifests, frame stores, workbooks)
* ``functions`` - column expressions shared by the jobs (parsing, normalising, box geometry)
* ``operators`` - reusable DataFrame operators (profiling, distributions, rows, graphs, boxes, ML)
* ``plans``     - the named jobs over the project tables, each ``job(spark, folder) -> DataFrame``
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
