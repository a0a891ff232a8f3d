"""Jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

Modules group the jobs by what they serve: scanning landed responses (``scan``),
normalising records for staging (``normalize``), the incremental fact sync
(``facts``), related records reached through links (``related``), the sync cycle
with its side effects (``sync``) and analytics over the synced data (``reports``).
"""
