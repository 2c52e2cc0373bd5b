"""Jobs over a folder of tables: each public function takes ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per name: ``page_links``, ``saved_ranks``,
``link_feed`` and ``gen_specs``.  Constants ending in ``_SQL`` state a job's
result in plain SQL over views of those tables, for checking.
"""
