"""showmetrics: podcast audience analytics on Spark.

Every job reads whole tables of download exports, feeds, snapshots, requests,
social payloads and logs, and computes per-show results with DataFrame
operations keyed by ``podcast_id``.
"""

__all__ = ["session", "tables"]
