"""Cleaning, profiling, price modelling and quoting of property listings on Spark.

The package turns a raw, locale-formatted listing export into a typed clean table,
profiles it, learns a target-encoded tree-ensemble price model and prices whole tables
of quote requests. Every step is a DataFrame-to-DataFrame function, so Catalyst plans
the work and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.4"
