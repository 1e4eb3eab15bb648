"""Rank and analyse the managers of residential buildings from raw housing feeds, on Spark."""

import sys

from pyspark import cloudpickle

from lotledger.policy import DEFAULT_POLICY, Neighborhood, Policy
from lotledger.session import build_session

__all__ = ["DEFAULT_POLICY", "Neighborhood", "Policy", "build_session"]

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
