"""Predefined queries over a directory of the study's Parquet tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write
tables use a new directory under ``spark.checkpoint.dir``; call the job in ``gazeloom.jobs`` or
``gazeloom.streaming`` directly to choose the output directory.
"""
