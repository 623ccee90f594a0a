"""quire: a Spark engine that turns stored bookshop pages and a knowledge-base
snapshot into a clean, linked book catalogue.

Modules:

- ``sources``: table readers with explicit schemas, and the file formats the
  jobs read and write (JSON lines, JSON snapshots, headed CSV, edit scripts).
- ``functions``: column expressions (Unicode stripping, entity decoding,
  ISBN checksums, date normalisation, script runs, vocabulary lookups).
- ``operators``: DataFrame-to-DataFrame steps over pages, the catalogue and
  the knowledge base.
- ``plans``: the end-to-end jobs that chain the operators and write results.
- ``streaming``: incremental ingestion of newly stored pages.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's UDF code with each task, so Python workers need no
# installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
