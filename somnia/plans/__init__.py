"""End-to-end jobs.  Each public job is a function ``(spark, data_dir) -> DataFrame``
over the tables of a data folder (``<data_dir>/<table>.parquet``)."""
