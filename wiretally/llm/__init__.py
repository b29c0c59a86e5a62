"""Operators that prepare a corpus for training language models.

Each operator takes DataFrames and returns a DataFrame. `queries` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code into task closures so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
