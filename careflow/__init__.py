"""careflow: origin-destination analysis of hospital admissions on Apache Spark.

Every admission record says where the patient lives (``origin``) and, through
the facility that treated them, where they were treated (``destination``).
The library turns that into a *flows* DataFrame and answers questions over
it: how many patients are treated away from home, which municipalities export
patients, which receive them, which specialties have no local care, and how
all of that changes over time.

Packages:

* ``careflow.sources``   readers with declared schemas, and report sinks
* ``careflow.functions`` column expressions (labels, rates, codes, states)
* ``careflow.plans``     end-to-end jobs that read tables and return results
* ``careflow.operators`` DataFrame-to-DataFrame analyses the jobs compose
* ``careflow.streaming`` Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
