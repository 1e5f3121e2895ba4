"""Ready-to-run jobs.  Each takes ``(spark, data_dir)``, reads the named tables from
``data_dir`` and returns the job's result as a DataFrame.  Jobs that write (topics,
serving tables, checkpoints) do so in a fresh folder under the session's
``spark.checkpoint.dir``."""
