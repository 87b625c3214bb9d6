"""Analytics over social-profile feeds, exports, name counts and like streams, on Spark.

Sub-packages:

* ``functions`` - column expressions for the text formats (feed lines,
  positional exports, frequency files, like lines);
* ``operators`` - DataFrame-to-DataFrame building blocks (records, wide
  rows, snapshots, histograms, frequencies, prefix graphs, likes);
* ``sources`` - reading and writing tables, feeds and delimited files;
* ``plans`` - end-to-end jobs taking ``(spark, folder)``;
* ``streaming`` - the Structured Streaming like-count jobs.
"""

__version__ = "0.1.0"
