"""Ready-made jobs: each takes ``(spark, root)`` where ``root`` is a folder of Parquet tables
named as in the data model, and returns the job's result DataFrame."""
