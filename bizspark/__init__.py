"""bizspark: business-table analytics as Spark DataFrame jobs.

Operators live in ``bizspark.operators`` (DataFrame in, DataFrame out), readers
and writers in ``bizspark.sources``, shared column expressions and word lists in
``bizspark.functions``, ready-to-run jobs over a folder of tables in
``bizspark.plans`` and Structured Streaming jobs in ``bizspark.streaming``.
"""

__version__ = "0.1.0"
