"""Prepare text and embeddings for language-model training: label, deduplicate, count, mix and pack.

Operators take a DataFrame with ``doc_id`` and ``text``, or ``vec_id`` and ``embedding``. Unless documented
otherwise, they return the input rows with result columns added. Existing columns with the same name are
overwritten, and all others pass through. Nothing else in Viewlake depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
