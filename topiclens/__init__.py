"""topiclens: topic analytics and article recommendation on Apache Spark.

Turns tables of HTML articles into clean tokens, builds vocabularies, trains
and applies LDA topic models, recommends keywords under per-app blocklists,
finds related articles by nearest-neighbour search over topic mixtures, and
reports hot topics and hot terms. Every job is a DataFrame plan.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run inside Spark tasks (pandas UDFs,
# grouped-map functions) are serialized by value, so executors need only
# PySpark and the libraries it already depends on.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
