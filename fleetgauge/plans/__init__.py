"""Batch jobs, grouped by domain.

Every job takes a SparkSession, the landing directory of input tables and keyword options, and
returns its result as a DataFrame. If a job can be expressed in SQL, the equivalent query is stored
next to it in a file of the same name; see :mod:`fleetgauge.statements`.
"""
