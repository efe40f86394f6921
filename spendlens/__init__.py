"""spendlens: customer segmentation on Spark.

Finds, validates and explains groups of accounts in tables of numeric
behaviour such as annual spend per product category.  Every operator is a
function from DataFrames and column names to DataFrames; the heavy work runs
as Spark jobs (aggregations, joins, windows, Arrow-batched numpy inside tasks)
and only bounded summaries (centroids, d x d matrices, K-row tables) ever
reach the driver.

Sub-packages:

* ``sources``    - readers for account snapshots, invoice lines, order tables,
                   embeddings and stored segment labels.
* ``functions``  - column-expression helpers (skewness correction, portable
                   hashing, Poisson weights, rounding) and small maths.
* ``operators``  - quality checks, distribution diagnostics, feature
                   preparation, K-Means, silhouette, Ward, stability, PCA,
                   segment profiling and naming.
* ``plans``      - runnable jobs that read named tables from a folder and
                   compose the operators, including the end-to-end run.
* ``streaming``  - Structured Streaming jobs for the running spend rollup and
                   for scoring arriving accounts.
"""

SPEND_FEATURES = ("fresh", "milk", "grocery", "frozen", "detergents_paper", "delicassen")
