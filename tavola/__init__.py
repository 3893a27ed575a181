"""tavola: restaurant loyalty and pizza-delivery analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - declared table schemas, schema-checked reads, writes that replace tables.
* ``functions`` - reusable column expressions (list parsing, unit parsing, rounding).
* ``operators`` - reusable relational building blocks (cleaning, skew-safe
  "rows at the group extreme", frequent itemsets, sessionisation).
* ``plans``     - the reports themselves, one function per report.
* ``streaming`` - Structured Streaming versions of the incremental reports.
"""

__version__ = "0.1.0"
