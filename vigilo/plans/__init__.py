"""The reporting jobs.  Every public job is a function of ``(spark, data_dir)``
reading the input tables of ``data_dir``; the underlying operators take
DataFrames and parameters."""
