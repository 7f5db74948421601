"""pricebook: turn landed crawl answers of a drug-price site into clean tables on Spark.

The crawl lands one row per request attempt (request columns plus the raw answer).
This package flattens those answers into typed tables (drug info, forms and
dosages, pharmacy prices, coupon routing codes), cleans text and URLs, builds
the work lists of each crawl phase, and reconciles long-running loads: which
requests are done, pending or failed, where a restart resumes, and where rows
recovered by a deferred retry belong.

Layout:
  functions/  Column expressions (slugs, tag stripping, rounding, URL rules, JSON text)
  sources/    reading landed tables, stage CSV files, listing HTML and crawler logs
  operators/  DataFrame -> DataFrame building blocks (answers, flattening, recovery)
  plans/      end-to-end jobs that read a landing folder and write stage tables
  streaming/  incremental versions of the loaders on Structured Streaming
"""

import sys

from pyspark import cloudpickle

# Python functions that run on executors (the listing-page parser, JSON text
# helpers, fetch helpers) travel with the task by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
