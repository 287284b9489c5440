"""presswatch: news-coverage analytics on Spark.

The package turns fetched feed documents and search-API responses into one
article store (one row per URL), tags each article with the tracked people it
names, scores sentiment against a lexicon and produces coverage reports as
DataFrames.

Layout:

* ``functions``  column expressions (date parsing, text cleaning, name detection)
* ``sources``    readers for the landing tables: feed XML, API JSON, archive, store
* ``operators``  DataFrame -> DataFrame steps (classify, dedupe, store, reports,
                 sentiment, data-quality checks)
* ``plans``      end-to-end jobs over a table folder (ingest, scoring, reports)
* ``streaming``  Structured Streaming versions of the ingest and report jobs
"""

from presswatch.config import RunParams, Watchlist

__all__ = ["RunParams", "Watchlist"]
