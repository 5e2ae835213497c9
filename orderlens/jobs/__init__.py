"""One runner per query, each taking ``(spark, tables_dir)``."""
