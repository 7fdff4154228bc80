"""Service-metric analytics and alerting on Spark DataFrames and Structured Streaming.

The library is a set of ``DataFrame -> DataFrame`` operators (``alarmlake.operators``),
readers for the raw inputs (``alarmlake.sources``), column helpers
(``alarmlake.functions``), ready-made jobs over a folder of tables
(``alarmlake.plans``) and streaming runners (``alarmlake.streaming``).
"""

__version__ = "0.1.0"
