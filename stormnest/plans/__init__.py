"""Table-level jobs: read the input tables of a data folder and run an operator.

Every ``run_*`` function takes ``(spark, data_dir)`` and returns a DataFrame;
whole jobs additionally store their products under the session's output
folder (see :mod:`stormnest.session`).
"""
