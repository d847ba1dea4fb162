"""End-to-end jobs: each reads a folder of tables and returns its result DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.  Jobs whose
purpose is to persist something (cleaned tables, split files, fitted models)
write it under the session's shared folder (``spark.checkpoint.dir``) and return
the table read back from there.
"""
