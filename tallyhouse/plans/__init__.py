"""Business pipelines, with one package per domain.

In each package, ``job`` defines the batch transformations: ``analyse`` computes all outputs from loaded tables,
and ``run`` does the same from CSV. ``queries`` exposes reports over the raw table directory as functions of
``(spark, data_dir)``. The ``.sql`` file named after a query contains the equivalent DuckDB SQL, and the tests
compare the two results.
"""
