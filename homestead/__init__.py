"""homestead: Spark-native housing data preparation, price modelling and scan OCR.

The library is a set of composable DataFrame operators plus ready-made jobs:

* ``functions``  column expressions: the repeatable hash draw, the price formula,
  CSV field parsing and path-glob matching.
* ``sources``    readers and writers: headered CSV (typed by header name), a
  staged folder replace that refuses to overwrite its own input, sharded CSV
  export, binary file listings.
* ``operators``  relational building blocks (enrich join, upsert by id,
  batch replay), data-quality reports, distributed generators, the random
  forest price model and image decoding / text extraction.
* ``plans``      end-to-end jobs that take a session and a folder of tables.
* ``streaming``  Structured Streaming versions of enrichment, upsert and OCR.

Every job builds a logical plan with the DataFrame API and leaves physical
planning to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"
