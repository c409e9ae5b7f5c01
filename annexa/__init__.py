"""annexa: statistical annex workbooks to audited tidy indicator tables, on Spark.

Subpackages:
  functions  - Column helpers (text cleaning, numeric coercion, period dates, file names)
  sources    - table readers, the workbook decoder and the tidy CSV reader/writer
  operators  - DataFrame -> DataFrame operators (sheets, extraction, quality, summaries)
  plans      - jobs: read the tables from a folder, run operators, write outputs
  streaming  - incremental versions of the ingest, CSV, merge and quality jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so that Python workers can run the
    executor-side callbacks (workbook decoding, CSV tokenizing, running totals) without
    the package being installed on the executors."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
