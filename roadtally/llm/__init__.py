"""Operators that turn raw pages and documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need it installed. Code that runs in a task
# must therefore not reference the rest of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
