"""paddock: a PySpark batch pipeline for a motor-racing results archive.

Landing files (CSV and JSON) are ingested into a bronze layer with row lineage,
cleaned into a silver layer (key checks, repeatable de-duplication, standard
names and casing) and published as a gold star schema: race, driver and
constructor dimensions plus one fact table of race and sprint results.
Reporting and audit jobs run on top of those layers.

Every step is a DataFrame -> DataFrame function, so Catalyst sees one plan per
job and can push filters and prune columns down to the scans.
"""

__all__ = ["datasets", "jobs"]
