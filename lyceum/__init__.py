"""lyceum: a Spark-native school-records warehouse.

The package cleans and classifies raw marks, builds a dimensional warehouse with
stable surrogate keys and insert-only loads, infers absences from a presence
journal and a school calendar, and answers filtered KPI, breakdown and top-k
reports.  Every job is a composition of DataFrame operations, so Catalyst plans
it and the work scales with the cluster.

Layout:

* ``lyceum.functions``  - Column -> Column rules (parsing, text, classification).
* ``lyceum.sources``    - declared schemas and readers for the raw extracts.
* ``lyceum.operators``  - DataFrame -> DataFrame builders (dimensions, facts,
  marts, reports, audits, text jobs, analytics).
* ``lyceum.plans``      - the warehouse (persistent tables and loads), the
  dashboards and the per-query jobs that read a folder of source tables.
* ``lyceum.streaming``  - Structured Streaming versions of the journal and
  grade loads.
"""

__version__ = "0.1.0"
