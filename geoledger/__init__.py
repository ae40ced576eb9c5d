"""geoledger: Spark jobs for geotechnical field data.

Projects, boreholes (points), geology intervals, SPT tests and core runs arrive as
loose JSON bodies from field tablets. The jobs here cleanse them, validate them
against parents and lookups, merge them into master tables by natural key, and
combine the ledger of synced field records with the master tables into one
history per borehole, in batch or with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
