"""cinder: table, stream, document, search and model jobs on Apache Spark.

Sub-packages: ``sources`` (readers and writers), ``functions`` (column
expressions), ``operators`` (DataFrame transformations), ``streaming``
(stream runners and streaming jobs), ``ml`` (feature preparation, models,
evaluation) and ``plans`` (jobs bound to named tables).
"""

__version__ = "0.1.0"
