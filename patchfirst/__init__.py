"""Prioritize vulnerability patching with Apache Spark.

The inputs are two feeds keyed by CVE id: ``kev``, a catalog of known exploited vulnerabilities, and
``epss``, a daily exploitation probability for each vulnerability. The outputs are cleaned tables,
a patch priority ranking, history tables, audits, reports and models.
"""

__version__ = "0.2.0"
