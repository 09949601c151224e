"""End-to-end jobs over a folder of export tables.

Every job takes ``(spark, folder, out_dir=None)``, writes its stage tables
below ``out_dir`` (by default a new folder under ``spark.checkpoint.dir``)
and returns its result as a DataFrame:

* ``review_jobs``    cleaning, period ratings, rating context, cohorts, check-ins
* ``influence_jobs`` elite and never-elite influence, audit scores, comparisons
* ``neighbour_jobs`` active elite reviews against their neighbouring reviews
* ``feature_jobs``   influence hand-off file, label summaries, feature sets
* ``model_jobs``     training file, classifier and regressor fits and reports
* ``study``          the whole study as one report

``python -m sway --list`` prints every job.
"""
