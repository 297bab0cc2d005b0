"""trackport: Spark jobs that export task-tracker data and verify database migrations.

Two families of jobs share one set of DataFrame operators:

* export (``trackport.plans.export``): flatten every live assignment with its
  assignee, creator, dependency and association lists and folder path into the
  21 import columns, then write one CSV file per project or per key window of a
  large project (``trackport.plans.files``).
* reconcile (``trackport.plans.reconcile``): count and checksum every table of a
  schema before and after a migration, keep the pre-migration snapshot durably,
  and report the tables and rows that changed.

Everything is expressed with DataFrame operators so that Catalyst plans it and
the work is partitioned across the cluster; nothing passes whole through the
Spark driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
