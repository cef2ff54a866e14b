"""The shop's jobs: each public function takes ``(spark, base_dir)`` and returns the
job's result as a DataFrame, reading the shop tables from ``base_dir``."""
