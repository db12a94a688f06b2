"""End-to-end jobs over the raw tables. Each job takes ``(spark, data_dir)``."""
