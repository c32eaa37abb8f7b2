"""Reports and jobs: each public function takes (spark, root, ...) and returns a DataFrame.

``root`` is the folder that holds the stored tables (one ``<name>.parquet``
dataset per table). Functions named after a report read only the tables that
report needs; the ``*_frame`` helpers take DataFrames for reuse in jobs.
"""
