"""lexiframe: Spark jobs that turn raw dictionary dumps into structured tables.

Inputs are MediaWiki XML dumps and revision feeds of dictionary wikis, and
Chinese-English dictionary text files.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst can prune, push down and fuse them; the ``plans`` package wires them
into the reports and cleaning jobs a data team runs.
"""

__version__ = "0.1.0"
