"""Text corpus preprocessing for language-model training: filter, deduplicate, scrub, pack, shard.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, null
text is treated as empty, text is never truncated, each input row produces one output row even if
its id is null or duplicated, other columns are ignored regardless of name, and empty input
produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
