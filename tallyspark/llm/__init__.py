"""Operators that prepare a text corpus for language-model training: filtering, deduplication, mixing, encoding.

Functions that run in Python workers are sent with their code, so executors need numpy and pyarrow but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
