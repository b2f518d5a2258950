"""Job entry points. Each takes a SparkSession and a directory of input tables, and returns its result.

Jobs that also write tables take an ``output_dir``, which defaults to a new directory under the
cluster's checkpoint location. Run any job by name with ``python -m lineweave``.
"""
