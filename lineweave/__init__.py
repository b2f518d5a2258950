"""Lineage and metadata analytics for Spark deployments, implemented as Spark jobs.

``functions``  SQL expression builders for dataset naming and value formatting
``operators``  DataFrame transformations
``plans``      execution patterns for handling data skew and iterative algorithms
``sources``    validated inputs, versioned output tables and message sinks
``streaming``  streaming and incremental versions of the operators
``models``     models trained on the metadata
``jobs``       entry points that read a directory of feeds and return or write a result
"""
