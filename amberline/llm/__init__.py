"""Text preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame with `doc_id` and `text` and ignore all other columns, regardless of name.
Null text is treated as an empty string, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the numpy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
