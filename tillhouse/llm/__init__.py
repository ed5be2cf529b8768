"""Text corpus preparation for language model training: scoring, filtering, deduplication, mixing and encoding."""

from pyspark import cloudpickle

import tillhouse

# Serialize the library's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(tillhouse)
