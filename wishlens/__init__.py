"""Find unmet customer needs in product reviews and catalog pages using Spark."""

import sys

from pyspark import cloudpickle

from wishlens.rules import BrandRules, MatchMode, TermRules
from wishlens.session import build_session

__all__ = ["BrandRules", "MatchMode", "TermRules", "build_session"]

# Serialize this package's code with each task so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
