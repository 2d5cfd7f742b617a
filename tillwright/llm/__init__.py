"""Operators that prepare a text corpus for training a language model.

Most take a DataFrame of documents with a ``text`` column and an integer ``doc_id``, and return it
with output columns added. Other columns pass through unchanged, unless they share a name with an
output column, in which case they are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
