"""Complete jobs: each takes ``(spark, data_dir, **params)`` and returns a DataFrame."""
