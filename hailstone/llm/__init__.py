"""Prepare text corpora for training language models: archive, filter, deduplicate, search, mix and pack them.

Document operators read the columns ``doc_id`` (BIGINT) and ``text``. ``hailstone.llm.queries`` applies each
operator to a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors only need the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
