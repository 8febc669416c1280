"""Built-in jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs write any output to a new scratch directory. To keep that output, call the functions in
``linkwright.plans`` and ``linkwright.streaming`` with your own directory.
"""
