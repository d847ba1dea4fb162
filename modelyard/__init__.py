"""modelyard: prepare rating and text data, fit models and score them with Spark.

The package is a set of plain functions over DataFrames:

* ``sources``    typed readers for the rating log, users, films, genres and messages,
                 plus writers for split files;
* ``functions``  column expressions (missing markers, digit checks, tokens, vectors);
* ``operators``  reusable DataFrame operators (current ratings, splits, top-k,
                 cosine neighbours, metrics, factorisation, clustering, sketches);
* ``plans``      end-to-end jobs that read a folder of tables and return a result;
* ``streaming``  Structured Streaming versions of ingest and running statistics.
"""

__version__ = "0.1.0"
