"""Text corpus preprocessing for language model training.

Operators read documents from the `doc_id` and `text` columns (plus `source` for mixing). Unless documented
otherwise, they follow these conventions:

- Null text is treated as an empty string. Text is never truncated.
- Every input row is a document, including rows with a null or duplicate id and fully null or duplicate rows.
- Other columns pass through, except that an output column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written under `spark.checkpoint.dir`, so they survive executor loss.
"""

from pyspark import cloudpickle

import gradelens

# Pickle the package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(gradelens)
