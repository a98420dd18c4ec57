"""Preparing text corpora for training language models.

Each module holds one operation on a table of documents (or embeddings, pages, token files) and
the thin job that applies it to the tables of a data folder. Executors need not have this package
installed: its Python functions are shipped by value.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
