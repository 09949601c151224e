"""sway: reviewer influence analytics on Spark.

The package measures whether a business's rating moves towards what a
reviewer gave it, compares ever-elite and never-elite reviewers, turns
reviewer profiles into labelled feature sets and trains classifiers and
regressors on them.  Everything is expressed as DataFrame and Spark ML
operations so that the same code runs on a laptop and on a cluster.

Layout:

* ``sway.sources``   readers and writers for the review site's exports
* ``sway.functions`` column expressions (dates, scoring rules, buckets)
* ``sway.operators`` DataFrame -> DataFrame building blocks
* ``sway.models``    Spark ML fits, sweeps and metrics
* ``sway.plans``     end-to-end jobs over a folder of tables
* ``sway.streaming`` incremental versions of the rating and influence jobs
"""

__version__ = "0.1.0"
