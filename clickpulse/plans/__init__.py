"""Named jobs over a folder of stored tables: each returns a DataFrame.

``clickpulse.plans.dashboard`` holds the batch jobs, ``clickpulse.plans.changes``
the per-interval change log and snapshots, ``clickpulse.plans.export`` the JSON
feeds and table writers.
"""
