"""torquelens: vehicle-dealer analytics on Spark DataFrames.

Sales reporting over a star schema, data profiling and cleaning, feature
preparation, clustering and PCA, classifier training and evaluation, and
batch enrichment of support tickets with a caller-supplied language model.

Sub-packages:

* ``sources``   - table schemas, file readers and report writers
* ``functions`` - column expressions (text repair, scoring, arrays)
* ``operators`` - reusable DataFrame operators (versions, statistics, ML)
* ``plans``     - the named jobs: each takes tables and returns a DataFrame
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
