"""stormnest: storm-following mesh preparation as Spark DataFrame jobs.

A storm track is cut into time segments, nested meshes are built around each
segment, surface rasters and model fields are moved onto them, consecutive
segments are blended into warm starts, and every product is audited. Segment,
domain, time and variable are columns, so one Spark job covers every case.
"""

__version__ = "0.1.0"
