"""Operators that prepare a corpus of documents for training language models.

Packing, decontamination, line de-duplication, licence and URL screening, personal data,
language and quality models, vector search and near-duplicate joins. Every operator takes
and returns DataFrames. Functions that run inside Python tasks travel to the executors by
value, so the executors need only the third-party libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
