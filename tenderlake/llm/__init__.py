"""Text corpus preprocessing for language-model training.

All operators take and return DataFrames, and handle edge cases consistently:

- Null text is treated as an empty string, and invalid UTF-8 is decoded as U+FFFD.
- Texts are never truncated, regardless of length.
- Duplicate rows, duplicate ids and null ids get no special handling.
- Empty input produces an empty result with the usual schema.
- Output columns overwrite input columns of the same name. Other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
