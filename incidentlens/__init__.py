"""incidentlens: descriptive studies of recorded attacks on Apache Spark.

Studies are DataFrame functions composed from Spark's own operators
(``incidentlens.plans``); readers and writers live in ``incidentlens.sources``,
column expressions in ``incidentlens.functions``, reusable operators in
``incidentlens.operators`` and continuously updated jobs in
``incidentlens.streaming``.
"""

__version__ = "0.1.0"
