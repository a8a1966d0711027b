"""Training data preparation for language models: filtering, deduplication, search, mixing, token files and manifests.

Document operators read the ``doc_id`` and ``text`` columns; vector operators read ``vec_id`` and ``embedding``. Other
columns never affect the result, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors only need this package's dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
