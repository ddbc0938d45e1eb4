"""Queries: each function takes ``(spark, data_dir)``, reads the tables of
that folder and returns a DataFrame.  Jobs that write live beside them and
take explicit output paths."""
