"""Named jobs. Each takes ``(spark, base_dir, ...)`` and returns a DataFrame;
``base_dir`` holds one parquet table per landed topic."""
