"""Operators that prepare training text for language models.

Each module holds one operator over ordinary DataFrames (documents, conversations
or embeddings) and, at its end, the query that applies it to a folder of tables.

The code of this package travels to the executors inside the tasks, so Python
workers need numpy, pyarrow, xxhash and tokenizers, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
