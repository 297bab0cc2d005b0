"""Operators that turn raw documents and web pages into language-model training data."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their tasks, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
