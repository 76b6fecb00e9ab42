"""Job entry points, each taking a SparkSession and a directory of ``<table>.parquet`` inputs.

Calls are isolated: each writes to a new directory in the shared scratch space. To persist tables
between runs, use :mod:`shelfscout.plans` or the CLI with your own directories.
"""
