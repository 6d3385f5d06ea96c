"""End-to-end jobs over stored tables.

Each public function takes ``(spark, folder)``, where ``folder`` holds the score
tables as ``<name>.parquet``, and returns the job's result as a DataFrame.  Jobs
that write output write under the session's checkpoint root and return what
they wrote, read back.
"""
