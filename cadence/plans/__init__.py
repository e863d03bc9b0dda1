"""Jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the Parquet tables (``tracks.parquet``,
``track_feed.parquet``, ...). Every job returns a lazy DataFrame; jobs that
materialise tables write them under the session's checkpoint folder.
"""
