"""Text preprocessing for language model training: filter, deduplicate, tokenize, pack and archive.

Operators select only the columns they need, so extra input columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Serialize this package with the tasks so that it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
