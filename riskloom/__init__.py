"""riskloom: credit-risk record cleaning, profiling, training and scoring on Spark.

The package turns dirty monthly customer records into typed, repaired model
features, profiles them, trains and evaluates tree-ensemble classifiers with
Spark MLlib, and scores request tables or streams with the saved model.

Layout:

* ``riskloom.functions``  - Column -> Column helpers (parsing, encodings).
* ``riskloom.sources``    - readers and writers (records, requests, splits, models).
* ``riskloom.operators``  - DataFrame -> DataFrame operators (fills, statistics,
  profiling, encoders, sampling, evaluation, models).
* ``riskloom.plans``      - the composed credit jobs (repair, clean, encode,
  prepare, train, score) and the ``(spark, data_dir)`` job entry points.
* ``riskloom.streaming``  - the continuous scoring job.
"""

__version__ = "0.1.0"
