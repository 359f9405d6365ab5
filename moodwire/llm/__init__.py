"""Corpus preparation for language model training. The rest of the library does not depend on it.

The operators accept any DataFrame with an integer id column and a text column, and follow these
conventions:

- Only the specified columns are read, so other columns cannot collide with intermediate ones.
- Rows with a null id cannot be referenced and are dropped. Null text is treated as empty.
- Text is never truncated, and empty input produces an empty result.
- Rows with the same id are treated as duplicates. Each operator documents how it handles them.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
