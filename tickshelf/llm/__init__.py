"""Text corpus preprocessing for language model training.

Each module defines one operator, and ``jobs`` applies them to a directory of datasets. All
document operators follow these conventions:

* Documents have an integer ``doc_id`` and a ``text``. Null text is treated as empty, and text is
  always read in full, regardless of length.
* Other columns pass through unchanged, whatever their names. An input column with the same name
  as an output column is overwritten.
* Rows with the same ``doc_id`` are treated as duplicates and get the same result. If their texts
  differ, they are still kept or dropped together, but operators that remove lines and passages
  work from each row's own text.
* Empty input produces an empty result with the usual schema.
* Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only
  loses its running tasks. The operators therefore run eagerly when called, rather than lazily.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
