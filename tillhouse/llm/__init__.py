"""Prepare text, chats and embeddings as training data for language models.

Documents are rows with `doc_id` and `text` columns. All operators accept duplicate or null IDs and
process the full text. Operators that return their input rows pass through all other columns,
except that an output column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
