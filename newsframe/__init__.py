"""newsframe: Spark-native jobs for labelled news-text classification studies.

The package turns raw labelled articles into cleaned, deduplicated, time-ordered
splits, profiles the corpus, builds sparse and dense text features, fits and
selects linear classifiers, explains their weights and organises the review of
their errors.  Every operator takes and returns Spark DataFrames.

Subpackages
-----------
functions   Column builders (text cleaning, date parsing, score transforms).
sources     Table readers and writers: raw tables, stored splits, word vectors,
            result records, caches and model stores.
operators   DataFrame-to-DataFrame operators grouped by stage.
plans       End-to-end jobs with the signature ``job(spark, data_dir)``.
streaming   Structured Streaming versions of ingest-time jobs.
"""

__version__ = "0.1.0"
