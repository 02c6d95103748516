"""tidepool: click-stream analytics and data movement as Spark jobs.

Subpackages: ``functions`` (column and SQL-expression builders), ``operators``
(DataFrame -> DataFrame operators), ``sources`` (readers and writers),
``plans`` (complete jobs) and ``streaming`` (Structured Streaming jobs).
"""
