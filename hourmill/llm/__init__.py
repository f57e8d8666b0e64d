"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. All operators accept
extra columns. Operators that add columns overwrite existing columns of the same name; operators
that return a report ignore unused columns. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors need only this package's dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
