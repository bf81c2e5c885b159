"""Episodes: snapshot cleaning, source resolution, per-day releases, TF-IDF.

Episode lists are keyed by show; the per-show limit of 5,000 newest entries
is a ``row_number`` filter that Spark turns into a partial top-k before the
shuffle, so no task ever holds more than the limit per show.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showmetrics.functions.dates import london_day
from showmetrics.functions.text import is_filled

KEEP_EPISODES = 5000
SNAPSHOT_TTL_HOURS = 6


def english_stop_words() -> list[str]:
    text = resources.files("showmetrics.resources").joinpath("english_stop_words.txt").read_text("utf-8")
    return [w for w in text.splitlines() if w and not w.startswith("#")]


def snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """Cached episode lists exploded to (podcast_id, fetched_at, feed_pos, published, title, day)."""
    return snapshots.select(
        "podcast_id", "fetched_at", F.posexplode("episodes").alias("feed_pos", "e")
    ).select(
        "podcast_id",
        "fetched_at",
        F.col("feed_pos").cast("int"),
        F.col("e.published").alias("published"),
        F.col("e.title").alias("title"),
        london_day(F.col("e.published")).alias("day"),
    )


def clean_entries(entries: DataFrame, keep: int = KEEP_EPISODES, keys: tuple[str, ...] = ("podcast_id",)) -> DataFrame:
    """Drop undated and blank entries, count (day, title) once, keep the newest.

    Repeats count once at their smallest position; per show the ``keep`` entries
    with the latest day (ties: smaller position) remain.
    """
    usable = entries.filter(F.col("published").isNotNull() & is_filled(F.col("title")))
    dedup = usable.groupBy(*keys, "day", "title").agg(F.min("feed_pos").alias("feed_pos"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("day").desc(), F.col("feed_pos")))
    return dedup.withColumn("_rank", rank).filter(F.col("_rank") <= keep).drop("_rank")


def snapshot_episodes(snapshots: DataFrame, keep: int = KEEP_EPISODES) -> DataFrame:
    return clean_entries(snapshot_entries(snapshots), keep).select("podcast_id", "day", "title", "feed_pos")


def resolve_sources(
    as_of: DataFrame, fetches: DataFrame, snapshots: DataFrame, ttl_hours: int = SNAPSHOT_TTL_HOURS
) -> DataFrame:
    """Per show: which episode source to use at ``as_of``.

    ``as_of`` has (podcast_id, as_of).  The result adds ``snapshot_at``,
    ``fetch_id`` (latest fetch at or before as_of), ``fetch_ok`` and ``source``:
    a fresh snapshot, else a usable fetch, else a stale snapshot, else none.
    """
    snaps = snapshots.select("podcast_id", F.col("fetched_at").alias("snapshot_at"))
    candidates = (
        as_of.join(fetches.select("podcast_id", "fetch_id", "fetched_at", "ok"), "podcast_id")
        .filter(F.col("fetched_at") <= F.col("as_of"))
        .groupBy("podcast_id")
        .agg(F.max_by(F.struct("fetch_id", "ok"), F.struct("fetched_at", "fetch_id")).alias("f"))
        .select("podcast_id", F.col("f.fetch_id").alias("fetch_id"), F.col("f.ok").alias("fetch_ok"))
    )
    out = as_of.join(snaps, "podcast_id", "left").join(candidates, "podcast_id", "left")
    fresh = F.col("snapshot_at") >= F.col("as_of") - F.make_dt_interval(hours=F.lit(ttl_hours))
    source = (
        F.when(F.coalesce(fresh, F.lit(False)), F.lit("snapshot"))
        .when(F.coalesce(F.col("fetch_ok"), F.lit(False)), F.lit("feed"))
        .when(F.col("snapshot_at").isNotNull(), F.lit("stale_snapshot"))
        .otherwise(F.lit("none"))
    )
    return out.withColumn("source", source)


def resolve_episodes(sources: DataFrame, feed_rows: DataFrame, snapshots: DataFrame, keep: int = KEEP_EPISODES) -> DataFrame:
    """The cleaned episodes of each show's chosen source."""
    from_snap = snapshot_entries(snapshots).join(
        sources.filter(F.col("source").isin("snapshot", "stale_snapshot")).select("podcast_id", "source"),
        "podcast_id",
    )
    from_feed = feed_rows.join(
        sources.filter(F.col("source") == "feed").select("podcast_id", "fetch_id", "source"),
        ["podcast_id", "fetch_id"],
    )
    cols = ["podcast_id", "source", "feed_pos", "published", "title", "day"]
    entries = from_snap.select(*cols).unionByName(from_feed.select(*cols))
    return clean_entries(entries, keep, keys=("podcast_id", "source")).select(
        "podcast_id", "day", "title", "feed_pos", "source"
    )


def source_status(sources: DataFrame) -> DataFrame:
    """Status rows naming the source; a stale snapshot warns, no source rejects."""
    code = (
        F.when(F.col("source") == "stale_snapshot", F.lit("warning"))
        .when(F.col("source") == "none", F.lit("rejected"))
        .otherwise(F.lit("ok"))
    )
    detail = F.when(F.col("source") == "stale_snapshot", F.lit("stale episode snapshot used")).when(
        F.col("source") == "none", F.lit("no episode source")
    ).otherwise(F.concat(F.lit("source "), F.col("source")))
    return sources.select("podcast_id", F.lit("episodes").alias("stage"), code.alias("code"), detail.alias("detail"))


def episodes_per_day(episodes: DataFrame) -> DataFrame:
    """Releases per show and London day, with titles in feed order."""
    ordered = F.array_sort(F.collect_list(F.struct("feed_pos", "title")))
    return episodes.groupBy("podcast_id", "day").agg(
        F.count(F.lit(1)).cast("int").alias("episodes_released"),
        F.transform(ordered, lambda s: s["title"]).alias("titles"),
    )


def attach_episodes(series: DataFrame, per_day: DataFrame) -> DataFrame:
    """Series rows with that day's release count and titles (0 and [] otherwise)."""
    joined = series.join(per_day, ["podcast_id", "day"], "left")
    return joined.withColumn("episodes_released", F.coalesce("episodes_released", F.lit(0))).withColumn(
        "episode_titles", F.coalesce("titles", F.array().cast("array<string>"))
    ).drop("titles")


def title_tfidf(episodes: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """TF-IDF weights of each show's distinct titles, L2-normalised per title.

    Tokens are maximal runs of two or more Unicode word characters of the
    lower-cased title, minus stop words; idf is ln((1 + N) / (1 + df)) + 1.
    """
    stops = english_stop_words() if stop_words is None else stop_words
    titles = episodes.filter(F.col("title").isNotNull()).select("podcast_id", "title").distinct()
    tokens = titles.withColumn("n_docs", F.count(F.lit(1)).over(Window.partitionBy("podcast_id"))).select(
        "podcast_id",
        "title",
        "n_docs",
        F.explode(F.regexp_extract_all(F.lower("title"), F.lit(r"(?U)\b\w\w+\b"), 0)).alias("term"),
    )
    if stops:
        tokens = tokens.filter(~F.col("term").isin(*stops))
    tf = tokens.groupBy("podcast_id", "title", "term", "n_docs").agg(F.count(F.lit(1)).alias("tf"))
    df = F.count(F.lit(1)).over(Window.partitionBy("podcast_id", "term"))
    raw = tf.withColumn("df", df).withColumn(
        "raw", F.col("tf") * (F.log((1 + F.col("n_docs")) / (1 + F.col("df"))) + 1)
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("podcast_id", "title")))
    return raw.withColumn("weight", F.col("raw") / norm).select("podcast_id", "title", "term", "weight")


BEFORE, AFTER = 7, 7  # days compared around a release


def episode_performance(episodes: DataFrame, series: DataFrame) -> DataFrame:
    """Each episode's mean downloads before and after its release, their lift, and its place in the show.

    Days without series rows don't count.  Lifts closer than 1e-9 share a place.
    """
    days = series.select("podcast_id", "day", "downloads").unionByName(
        episodes.select("podcast_id", "day", F.lit(None).cast("double").alias("downloads"))
    )
    around = Window.partitionBy("podcast_id").orderBy(F.unix_date("day"))
    means = (
        days.groupBy("podcast_id", "day")
        .agg(F.avg("downloads").alias("value"))
        .withColumn("before", F.avg("value").over(around.rangeBetween(-BEFORE, -1)))
        .withColumn("after", F.avg("value").over(around.rangeBetween(0, AFTER)))
        .drop("value")
    )
    better = F.expr(
        "count(lift) over (partition by podcast_id order by lift range between 1e-9d following and unbounded following)"
    )
    return (
        episodes.select("podcast_id", "day", "title")
        .join(means, ["podcast_id", "day"])
        .withColumn("lift", F.when(F.col("before") > 0, F.col("after") / F.col("before") - 1))
        .withColumn("place", F.when(F.col("lift").isNotNull(), (better + 1).cast("int")))
    )
