"""Batch jobs, organised by subject area.

A job is a function of ``(spark, data_dir)`` that reads the tables in that directory and returns its
result. Jobs that also write tables take an ``output_dir``, which defaults to a new directory in
shared storage. The ``.sql`` file of the same name contains the reference query used by the tests.
"""
