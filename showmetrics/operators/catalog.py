"""Show catalogue: registration, lookup, updates and deletion as batch jobs.

Keys are the lower-case hex SHA-256 of a value trimmed, lower-cased and with
white-space runs collapsed, so case and spacing never matter.

Requests that change titles or URLs must be applied in arrival order, because
whether one clashes depends on what earlier ones did.  Only shows that share an
id, a title key or a URL key can affect each other, so the requests are split
into connected components of that sharing graph and each component is replayed in order by a
small grouped kernel.  Unrelated shows never meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showmetrics.functions.text import is_filled, show_key, strip_space
from showmetrics.operators.components import connected_components

UPDATE_METHODS = ("PUT", "PATCH")
CATALOG_METHODS = ("POST", "PUT", "PATCH", "DELETE")


def complete(df: DataFrame) -> DataFrame:
    """Rows whose title and rss_url are both non-empty after trimming."""
    return df.filter(is_filled(F.col("title")) & is_filled(F.col("rss_url")))


def with_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("title_key", show_key(F.col("title"))).withColumn("url_key", show_key(F.col("rss_url")))


def ordered_position(df: DataFrame, order_col: str, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """1-based rank by ``order_col`` without moving all rows into one partition.

    Rows are range-partitioned and sorted, frozen with ``materialize``; each
    partition's offset comes from a tiny table of per-partition counts.
    """
    ranged = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    frozen = materialize(ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))
    counts = frozen.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    return frozen.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid").withColumn(
        "position", (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int")
    ).drop("_pid", "_mid", "_off", "_first")


def list_shows(podcasts: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    shows = complete(podcasts).select("podcast_id", "title", "rss_url")
    return ordered_position(shows, "podcast_id", materialize)


def register_shows(podcasts: DataFrame, requests: DataFrame) -> DataFrame:
    """Outcome of every exact 'POST' request, independent of row order."""
    posts = with_keys(requests.filter(F.col("method") == "POST"))
    filled = is_filled(F.col("title")) & is_filled(F.col("rss_url"))
    posts = posts.withColumn("_complete", filled)
    existing = with_keys(podcasts)
    taken_ids = podcasts.select(F.col("podcast_id").alias("_pid")).distinct()
    first_title = posts.filter("_complete").groupBy("title_key").agg(F.min("request_id").alias("_t_first"))
    first_url = posts.filter("_complete").groupBy("url_key").agg(F.min("request_id").alias("_u_first"))
    have_title = existing.filter(F.col("title_key").isNotNull()).select("title_key").distinct().withColumn("_t_old", F.lit(True))
    have_url = existing.filter(F.col("url_key").isNotNull()).select("url_key").distinct().withColumn("_u_old", F.lit(True))
    j = (
        posts.join(taken_ids, posts["podcast_id"] == taken_ids["_pid"], "left")
        .join(first_title, "title_key", "left")
        .join(first_url, "url_key", "left")
        .join(have_title, "title_key", "left")
        .join(have_url, "url_key", "left")
    )
    title_taken = F.coalesce(F.col("_t_old"), F.lit(False)) | (F.col("_t_first") < F.col("request_id"))
    url_taken = F.coalesce(F.col("_u_old"), F.lit(False)) | (F.col("_u_first") < F.col("request_id"))
    outcome = (
        F.when(~F.col("_complete"), F.lit("missing_fields"))
        .when(F.col("podcast_id").isNotNull() & F.col("_pid").isNotNull(), F.lit("id_taken"))
        .when(F.coalesce(title_taken, F.lit(False)), F.lit("title_taken"))
        .when(F.coalesce(url_taken, F.lit(False)), F.lit("url_taken"))
        .otherwise(F.lit("created"))
    )
    return j.select(
        "request_id",
        F.coalesce(F.col("podcast_id"), F.col("url_key")).alias("podcast_id"),
        "title_key",
        "url_key",
        outcome.alias("outcome"),
        strip_space(F.col("title")).alias("title"),
        strip_space(F.col("rss_url")).alias("rss_url"),
    )


def find_shows(podcasts: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer 'GET' requests by id, else normalised title, else normalised URL."""
    gets = with_keys(requests.filter(F.col("method") == "GET")).select("request_id", "podcast_id", "title_key", "url_key")
    shows = with_keys(complete(podcasts))
    by_id = shows.select(F.col("podcast_id").alias("_id"), F.struct("podcast_id", "title", "rss_url").alias("m_id"))
    by_title = shows.groupBy("title_key").agg(F.min(F.struct("podcast_id", "title", "rss_url")).alias("m_title"))
    by_url = shows.groupBy("url_key").agg(F.min(F.struct("podcast_id", "title", "rss_url")).alias("m_url"))
    j = (
        gets.join(by_id, gets["podcast_id"] == by_id["_id"], "left")
        .join(by_title, "title_key", "left")
        .join(by_url, "url_key", "left")
    )
    m = F.when(F.col("podcast_id").isNotNull(), F.col("m_id")).otherwise(F.coalesce("m_title", "m_url"))
    return j.select(
        "request_id",
        m["podcast_id"].alias("found_id"),
        m["title"].alias("title"),
        m["rss_url"].alias("rss_url"),
    )


def delete_outcomes(podcasts: DataFrame, requests: DataFrame) -> DataFrame:
    """'deleted' for the first exact 'DELETE' of a catalogue show, else 'not_found'."""
    dels = requests.filter(F.col("method") == "DELETE")
    known = podcasts.select(F.col("podcast_id").alias("_known")).distinct()
    first = F.row_number().over(Window.partitionBy("podcast_id").orderBy("received_at", "request_id"))
    j = dels.join(known, dels["podcast_id"] == known["_known"], "left").withColumn("_first", first)
    outcome = F.when(F.col("_known").isNotNull() & (F.col("_first") == 1), F.lit("deleted")).otherwise(F.lit("not_found"))
    return j.select("request_id", "podcast_id", outcome.alias("outcome"))


# --- ordered application within components ------------------------------------


def _entities(podcasts: DataFrame, requests: DataFrame, methods: tuple[str, ...]) -> DataFrame:
    """Initial rows and relevant requests, each with its id node and key nodes."""
    rows = with_keys(podcasts).select(
        F.lit(0).alias("is_req"),
        "podcast_id",
        "title",
        "rss_url",
        F.lit(None).cast("string").alias("method"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("bigint").alias("request_id"),
        F.when(is_filled(F.col("title")), F.col("title_key")).alias("title_key"),
        F.when(is_filled(F.col("rss_url")), F.col("url_key")).alias("url_key"),
    )
    req = requests.filter(F.col("method").isin(*methods))
    req = with_keys(req).withColumn(
        "title_key", F.when(is_filled(F.col("title")), F.col("title_key"))
    ).withColumn("url_key", F.when(is_filled(F.col("rss_url")), F.col("url_key")))
    req = req.withColumn(
        "podcast_id",
        F.when((F.col("method") == "POST") & F.col("podcast_id").isNull(), F.col("url_key")).otherwise(F.col("podcast_id")),
    )
    req = req.select(
        F.lit(1).alias("is_req"),
        "podcast_id",
        "title",
        "rss_url",
        "method",
        "received_at",
        "request_id",
        "title_key",
        "url_key",
    )
    return rows.unionByName(req).withColumn(
        "node", F.concat(F.lit("i:"), F.coalesce("podcast_id", F.concat(F.lit("r:"), F.col("request_id").cast("string"))))
    )


def components(entities: DataFrame) -> DataFrame:
    """Component label (smallest node name) of every node of the id-key graph."""
    edges = [
        entities.filter(F.col(key).isNotNull()).select(F.col("node").alias("a"), F.concat(F.lit(mark), key).alias("b"))
        for key, mark in (("title_key", "t:"), ("url_key", "u:"))
    ]
    nodes = entities.select("node").distinct().withColumnRenamed("node", "n")
    found = connected_components(edges[0].unionByName(edges[1]))
    return nodes.join(found, F.col("n") == F.col("node"), "left").select("n", F.coalesce("component", "n").alias("label"))


OUT_SCHEMA = (
    "kind string, podcast_id string, title string, rss_url string, created boolean, n_updates int, "
    "request_id bigint, method string, outcome string"
)


def _replay(mode: str):
    """A grouped kernel that applies one component's requests in arrival order."""

    def norm(v):
        return " ".join(v.strip().lower().split()) if isinstance(v, str) else None

    def filled(v):
        return isinstance(v, str) and v.strip() != ""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        shows: dict[str, dict] = {}
        # Owners of each normalised title and URL, so a clash check is a lookup.
        owners: dict[str, dict[str, set]] = {"title": {}, "rss_url": {}}

        def own(pid: str, field: str, value, add: bool) -> None:
            key = norm(value)
            if key is None:
                return
            holders = owners[field].setdefault(key, set())
            if add:
                holders.add(pid)
            else:
                holders.discard(pid)

        def put(pid: str, record: dict) -> None:
            shows[pid] = record
            own(pid, "title", record["title"], True)
            own(pid, "rss_url", record["rss_url"], True)

        def drop(pid: str) -> None:
            record = shows.pop(pid)
            own(pid, "title", record["title"], False)
            own(pid, "rss_url", record["rss_url"], False)

        def taken(field: str, value, me) -> bool:
            key = norm(value)
            return key is not None and any(h != me for h in owners[field].get(key, ()))

        for r in pdf[pdf["is_req"] == 0].itertuples(index=False):
            put(r.podcast_id, {"title": r.title, "rss_url": r.rss_url, "created": False, "n": 0})

        status = []
        reqs = pdf[pdf["is_req"] == 1].sort_values(["received_at", "request_id"])
        for r in reqs.itertuples(index=False):
            m = r.method
            pid = r.podcast_id
            if m == "POST" and mode == "apply":
                if not (filled(r.title) and filled(r.rss_url)):
                    out = "missing_fields"
                elif pid in shows:
                    out = "id_taken"
                elif taken("title", r.title, None):
                    out = "title_taken"
                elif taken("rss_url", r.rss_url, None):
                    out = "url_taken"
                else:
                    put(pid, {"title": r.title.strip(), "rss_url": r.rss_url.strip(), "created": True, "n": 0})
                    out = "created"
            elif m in UPDATE_METHODS:
                if pid is None or pid not in shows:
                    out = "not_found"
                else:
                    new = {}
                    if m == "PUT":
                        if filled(r.title) and filled(r.rss_url):
                            new = {"title": r.title.strip(), "rss_url": r.rss_url.strip()}
                    else:
                        if filled(r.title):
                            new["title"] = r.title.strip()
                        if filled(r.rss_url):
                            new["rss_url"] = r.rss_url.strip()
                    if not new:
                        out = "missing_fields"
                    elif "title" in new and taken("title", new["title"], pid):
                        out = "title_taken"
                    elif "rss_url" in new and taken("rss_url", new["rss_url"], pid):
                        out = "url_taken"
                    else:
                        record = dict(shows[pid])
                        record.update(new)
                        record["n"] += 1
                        drop(pid)
                        put(pid, record)
                        out = "updated"
            elif m == "DELETE" and mode == "apply":
                if pid in shows:
                    drop(pid)
                    out = "deleted"
                else:
                    out = "not_found"
            else:
                out = "ignored"
            status.append(("status", pid, None, None, None, None, r.request_id, m, out))
        rows = [("show", pid, s["title"], s["rss_url"], s["created"], s["n"], None, None, None) for pid, s in shows.items()]
        return pd.DataFrame(rows + status, columns=[c.split()[0] for c in OUT_SCHEMA.split(", ")])

    return run


def replay_requests(
    podcasts: DataFrame, requests: DataFrame, mode: str, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Final catalogue rows ('show') and per-request outcomes ('status').

    ``mode`` 'update' applies only PUT and PATCH; 'apply' also creates and
    deletes.  Shows untouched by any request pass through without the kernel.
    """
    methods = UPDATE_METHODS if mode == "update" else CATALOG_METHODS
    ents = materialize(_entities(podcasts, requests, methods))
    labels = components(ents)
    tagged = ents.join(labels.select(F.col("n").alias("node"), "label"), "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    active = tagged.filter(F.col("is_req") == 1).select("label").distinct()
    work = tagged.join(active, "label", "left_semi")
    replayed = work.groupBy("label").applyInPandas(_replay(mode), OUT_SCHEMA)
    idle = tagged.filter(F.col("is_req") == 0).join(active, "label", "left_anti").select(
        F.lit("show").alias("kind"),
        "podcast_id",
        "title",
        "rss_url",
        F.lit(False).alias("created"),
        F.lit(0).alias("n_updates"),
        F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("string").alias("method"),
        F.lit(None).cast("string").alias("outcome"),
    )
    ignored = requests.filter(~F.col("method").isin(*methods)).select(
        F.lit("status").alias("kind"),
        "podcast_id",
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("rss_url"),
        F.lit(None).cast("boolean").alias("created"),
        F.lit(None).cast("int").alias("n_updates"),
        "request_id",
        "method",
        F.lit("ignored").alias("outcome"),
    )
    return materialize(replayed.unionByName(idle).unionByName(ignored))
