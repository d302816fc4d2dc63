"""Load and report on a sales warehouse with Spark.

``cellar.sources`` lands and stores tables, ``cellar.functions`` and
``cellar.operators`` hold the reusable rules and transforms, ``cellar.plans``
holds the jobs (silver, gold, reports, quality, forecasts, the daily run),
and ``cellar.streaming`` runs the nightly loads as streams.
"""
