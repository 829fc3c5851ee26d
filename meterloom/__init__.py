"""Smart-meter electricity data on Apache Spark, from raw exchange files to household features."""

import sys

from pyspark import cloudpickle

from meterloom.config import JobConfig, Study
from meterloom.session import build_session

# Pickle the library by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["JobConfig", "Study", "build_session"]
