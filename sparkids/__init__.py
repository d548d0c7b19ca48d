"""Intrusion analytics on Spark.

DataFrame operators and jobs for labelled network-connection captures, login
logs and session tables: taxonomy checks, ordinal encoding, standardization,
site partitioning, weighted model averaging, network scoring, evaluation
metrics and table profiling.
"""

from sparkids.constants import CATEGORIES, FEATURES, SITE_CLASSES

__all__ = ["CATEGORIES", "FEATURES", "SITE_CLASSES"]
