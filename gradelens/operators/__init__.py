"""General-purpose statistics and models that take and return DataFrames.

Conventions used throughout this package:

* `by` lists the grouping columns. If omitted, the whole table is one group; otherwise each group is analysed
  independently within the same Spark jobs.
* Null, NaN and infinite values are treated as missing. They are skipped per column in univariate statistics
  and per row in multivariate ones. Results that cannot be computed are null.
* `fit_*` functions compute the model eagerly and return it as a DataFrame, which can be stored like any
  other table. Applying a model is a separate, lazy step.
"""
