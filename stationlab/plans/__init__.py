"""End-to-end jobs.

Every job here is a function of ``(spark, tables_dir)``: it reads the named
Parquet tables of a dataset folder (``observations``, ``archive_lines``,
``date_ranges``, ``record_layout``) and returns the answer as a lazy
DataFrame.  Jobs that must write before they can answer write under the
session's shared checkpoint folder.  Where a job's answer can be stated in
SQL, the module holds that SQL (DuckDB dialect, over the same tables as
views) as a constant next to the job, and the tests compare the two.
"""
