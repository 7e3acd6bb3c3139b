"""cellwise: telecom usage, CRM replication and FX analytics as Spark DataFrame jobs.

The package is organised by role:

- ``sources``   readers and writers for the raw tables, CSV drops and message logs
- ``functions`` column expressions shared by the operators (text parsing, tariffs, time buckets)
- ``operators`` DataFrame -> DataFrame transformations, usable in batch and in streams
- ``plans``     whole jobs and the table-level entry points that read a folder of tables
- ``streaming`` Structured Streaming jobs with checkpointed, idempotent sinks
"""

__version__ = "0.1.0"
