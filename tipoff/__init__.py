"""tipoff: college basketball standings and scoreboards on Spark.

The package turns landed game schedules into ranked team standings and
landed scoreboard feed documents into flat per-game rows, stores both as
JSON datasets per sport, and keeps them current as new snapshots land.

Modules are grouped by role:

* ``tipoff.functions``  -- column expressions (ratios, displays, feed fields)
* ``tipoff.sources``    -- reading schedules and feeds, storing and serving results
* ``tipoff.operators``  -- DataFrame -> DataFrame transformations
* ``tipoff.plans``      -- end-to-end jobs and reports over a folder of tables
* ``tipoff.streaming``  -- Structured Streaming refresh of the stored results
"""

__version__ = "0.1.0"
