"""Spark-native listing analytics and resale price modelling.

The package turns scraped marketplace listings (snapshot CSV rows and stored
search-result pages) into a typed modelling table, oversamples rare price
ranges, fits and compares regression models with MLlib, calibrates 80%
prediction bands, and validates and scores listings in batch or as streams.

Layout:
    functions/  Column -> Column helpers (text parsers, hashing, JSON requests)
    sources/    table readers, snapshot CSV I/O, page extraction, model bundles
    operators/  DataFrame -> DataFrame building blocks (dedup, funnel, splits,
                resampling, features, estimators, evaluation, scoring)
    plans/      end-to-end jobs over a folder of tables
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
