"""Structured Streaming jobs.

Each job is a :class:`~topicweir.streaming.job.StreamJob` over streaming DataFrames that stores its
tables and checkpoints in one output directory and resumes from there. A companion function taking
``(spark, data_dir)`` runs the job to completion over an archive and returns the final table.
"""
