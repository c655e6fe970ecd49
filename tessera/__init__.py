"""tessera: a Spark-native analytics library.

Keyed collections, tables and SQL, property graphs, feature pipelines and
models, and streaming word counts, all expressed as DataFrame plans so that
Catalyst and the adaptive executor choose the physical strategy.

Subpackages:

* ``functions``  column expressions (splitting, strict typed fields, trimming)
* ``sources``    readers and writers (line files, JSON Lines, JDBC, topics)
* ``operators``  keyed aggregates, joins, sorts, graph algorithms, ML stages
* ``streaming``  Structured Streaming jobs with replay-safe sinks
* ``plans``      end-to-end jobs over named tables, one function per job
"""

__version__ = "0.1.0"
