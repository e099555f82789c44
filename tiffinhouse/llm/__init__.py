"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization and sharding.

Nothing else in the library depends on this package. All operators follow these conventions:

- Null text is treated as an empty string, and texts are never truncated. A task holds one batch of rows at a time,
  so memory usage scales with the longest text rather than the partition size.
- An operator that adds columns overwrites input columns with the same names and passes all others through.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir`` and all operators are deterministic, so a task retried
  after executor loss produces the same rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
