"""Studies (DataFrame -> DataFrame) and the jobs that run them on a source folder.

* ``studies``    -- the eighteen gallery studies and ``run_study`` by name
* ``breakdowns`` -- all-places, per-decade, rate and share forms of the studies
* ``quality``    -- validation, de-duplication, place names, country codes
* ``releases``   -- merging a later release's upserts and deletes
* ``links``      -- multi-part events and co-credited group networks
* ``estimates``  -- sketches: distinct counts, quantiles, heavy hitters
* ``forecast``   -- next years' attacks per country
* ``gallery``    -- CSV export, chart series, named runs, full refresh
* ``jobs``       -- every study as a ``(spark, source_dir)`` job, and the
  jobs that write cleaned tables
"""
