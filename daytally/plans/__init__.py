"""Ready-made jobs.  Each takes a ``SparkSession`` and the folder holding the input
tables (``sales_feed``, ``feed_files``, ``settled_data``, ``recon_requests`` as
Parquet) and returns a lazy DataFrame."""
