"""somnia: a Spark-native toolkit for classifying tabular health records.

The package covers the whole flow of a small sleep-disorder classifier, with
every step expressed as Spark DataFrame, Spark ML or Structured Streaming work:

* ``sources``   - declared-schema table, CSV, JSON-lines and model I/O
* ``functions`` - column expressions (label coding, strict number parsing,
  JSON records, log lines, seeded hashes)
* ``operators`` - DataFrame operators (label dictionaries, splits, features,
  classifiers, metrics, latest-row lookups, form validation, message decoding)
* ``plans``     - the end-to-end jobs, each a function of ``(spark, data_dir)``
* ``streaming`` - the streaming jobs (topic archive, scoring, latest-row upserts)
"""

__version__ = "0.1.0"
