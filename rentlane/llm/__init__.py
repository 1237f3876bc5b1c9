"""Preparation of text corpora for language-model training.

Duplicate removal, filtering, decontamination and packing of documents, each
as an operator on DataFrames; ``queries`` applies them to stored tables.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run on the workers travel with their code, so workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
