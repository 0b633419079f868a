"""Named jobs and queries over a folder of the feed's tables.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds the tables
as ``<name>.parquet``, and returns a DataFrame.  Jobs that write (streams,
archives, exports) write under the session's shared checkpoint folder and
return what they wrote, read back.
"""
