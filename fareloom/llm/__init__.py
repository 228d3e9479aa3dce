"""Operators that turn a raw text corpus into training data for language models.

They work on tables of documents (`doc_id`, `text`, plus `source` for mixing), pages (`html`) and
vectors (`id`, `vector`). Nothing else in Fareloom depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value into task closures so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules["fareloom"])
