"""Arabic abstract analysis and human-versus-machine text classification on Apache Spark.

Subpackages: ``functions`` (text and stylometry expressions), ``sources``
(tables, CSV, Parquet), ``operators`` (DataFrame operators), ``streaming``
(file streams and sinks) and ``plans`` (the jobs, each ``(spark, data_dir)``).
"""

__version__ = "0.1.0"
