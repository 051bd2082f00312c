"""notesift: screen and classify free-text clinical notes with Spark.

The package selects new notes by keyword and date, drops notes a registry
already knows, keeps and normalises the sentences that matter, builds TF-IDF
n-gram features, trains and evaluates a logistic-regression classifier and
scores daily or incremental batches for human review.

Layout:

* ``functions``  column expressions (text normalisation, tokens, n-grams)
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``sources``    tables, CSV batches and daily export files
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  incremental forms of the daily jobs
"""

__version__ = "0.1.0"
