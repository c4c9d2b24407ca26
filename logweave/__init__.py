"""logweave: keyed message-log analytics as Spark DataFrame jobs.

The package turns partitioned, offset-ordered record logs (sensor readings,
stock quotes, text lines, captured row changes) and the relational tables
around them (a book catalog, application users) into Spark jobs:

* ``sources``   read and write record logs, text files and stored tables;
* ``functions`` column-level codecs: JSON decoding, tokenising, formatting;
* ``operators`` DataFrame -> DataFrame building blocks: windows, interval
  joins, prefix scans, routing, compaction, keyed table maintenance;
* ``plans``     the end-to-end jobs, each a function of (spark, data_dir);
* ``streaming`` Structured Streaming forms with checkpointed, replay-safe sinks.
"""

__version__ = "0.1.0"
