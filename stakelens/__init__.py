"""Spark jobs behind Ethereum staking and client-diversity dashboards.

The package ingests landed crawler documents, block-client predictions,
validator feed pages, remote query results and node pages, enriches peers
with their hosting network and execution client, and derives the dashboard
tables (client share, hosting concentration, validator returns, staking
growth) as DataFrame plans that Catalyst optimises end to end.

Layout:

- ``functions``: column expressions (slot calendar, hex keys, returns,
  provider rules, IP text, HTML cells).
- ``sources``: readers and decoders for stored tables and landed payloads,
  and the versioned table store that jobs write to.
- ``operators``: reusable relational building blocks (ranking per key,
  key checks, cursors, longest-prefix lookup, deposit normalisation).
- ``plans``: the derived tables, analytics and ingestion loads.
- ``streaming``: the same loads as checkpointed Structured Streaming jobs.
- ``jobs``: one entry point per job taking ``(spark, source_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
