"""Text corpus preprocessing for language model training.

The operators take documents with an integer ``doc_id`` and a ``text`` column. Null text is treated
as empty. Columns added by an operator replace input columns of the same name; all other columns
pass through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
