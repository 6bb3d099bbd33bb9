"""shelfrec: collaborative-filtering analytics for book-shelf rating logs on PySpark.

The package is a library of functions from DataFrames to DataFrames. The caller
owns the SparkSession and every input and output path.

Layout:
    functions/  column expressions (stable hashing, vector algebra, id parsing, genres)
    sources/    readers and writers (typed tables, raw CSV export lines, Parquet sinks)
    operators/  reusable relational building blocks (sampling, splitting, scoring,
                top-k, ranking metrics, dense ids, search forest, layout, sketches)
    plans/      end-to-end jobs over a folder of input tables
    streaming/  Structured Streaming jobs over the shelf change feed
"""

__version__ = "0.1.0"
