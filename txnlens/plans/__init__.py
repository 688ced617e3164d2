"""End-to-end jobs and table-level entry points.

Each module holds jobs that take DataFrames and output locations, plus
functions of ``(spark, data_dir)`` that run one job or operator over the
tables of a data folder (``staging_txns``, ``txn_messages``, ``txn_history``,
``masked_extract``) and return its result as a DataFrame.
"""
