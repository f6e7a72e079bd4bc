"""Jobs: end-to-end plans that read the landed tables, write their outputs and return results.

Each public function taking ``(spark, data_dir)`` runs one job over the tables stored
as ``<data_dir>/<table>.parquet`` and returns its result as a DataFrame; jobs that
write take a fresh workspace under the cluster's shared folder.
"""
