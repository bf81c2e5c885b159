"""Missing-episode flags and reviewers' decisions on them.

Reviews are applied as set operations instead of a replay: per show and day,
explicit entries are aggregated (count of acceptances, first acceptance, last
decision), and of the show's 'ALL' requests only the first can matter, because
acceptances only ever clear flags.  The result equals applying every request
in (received_at, request_id) order, entry by entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BOOL_ACCEPTED = r'"accepted"\s*:\s*(true|false)\s*[,}]'
_STRING_DATE = r'"date"\s*:\s*"'


def flag_missing_episodes(spikes: DataFrame) -> DataFrame:
    """A spike that is not anomalous on a day without releases may be a missing episode."""
    flag = F.col("is_spike") & ~F.col("is_anomalous") & (F.col("episodes_released") == 0)
    return spikes.withColumn("potential_missing_episode", flag).withColumn(
        "deduced_episodes_released", (F.col("episodes_released") + flag.cast("int")).cast("int")
    )


def list_missing_episodes(flags: DataFrame) -> DataFrame:
    """Distinct flagged days per show, with the date as yyyy-MM-dd."""
    return (
        flags.filter("potential_missing_episode")
        .select("podcast_id", "day")
        .distinct()
        .withColumn("date_text", F.date_format("day", "yyyy-MM-dd"))
    )


def parse_review_requests(requests: DataFrame) -> DataFrame:
    """Validate review bodies.

    Adds ``kind`` ('all' or 'list'), ``entries`` (array of struct<idx, date,
    accepted>) and ``reason`` (null when valid).  A request is invalid when its
    body is not JSON, its updates are neither "ALL" nor a non-empty list, or an
    entry lacks a non-empty string date or a boolean accepted.
    """
    body = F.col("body")
    is_json = F.get_json_object(body, "$").isNotNull() & F.trim(body).startswith("{")
    updates = F.get_json_object(body, "$.updates")
    is_all = body.rlike(r'"updates"\s*:\s*"ALL"') & (updates == "ALL")
    items = F.from_json(updates, "array<string>")
    is_list = F.coalesce(F.trim(updates).startswith("["), F.lit(False)) & items.isNotNull()

    def entry_ok(e: Column) -> Column:
        date = F.get_json_object(e, "$.date")
        return (
            F.coalesce(F.trim(e).startswith("{"), F.lit(False))
            & e.rlike(_STRING_DATE)
            & e.rlike(_BOOL_ACCEPTED)
            & F.coalesce(date != "", F.lit(False))
        )

    entries = F.transform(
        items,
        lambda e, i: F.struct(
            i.cast("int").alias("idx"),
            F.get_json_object(e, "$.date").alias("date"),
            (F.get_json_object(e, "$.accepted") == "true").alias("accepted"),
            entry_ok(e).alias("ok"),
        ),
    )
    out = requests.withColumn("entries", F.when(is_list, entries))
    reason = (
        F.when(~F.coalesce(is_json, F.lit(False)), F.lit("invalid_json"))
        .when(is_all, F.lit(None))
        .when(~is_list | (F.size("entries") == 0), F.lit("invalid_updates"))
        .when(~F.forall("entries", lambda e: e["ok"]), F.lit("invalid_entry"))
    )
    kind = F.when(is_all, F.lit("all")).otherwise(F.lit("list"))
    return out.withColumn("reason", reason.cast("string")).withColumn("kind", kind)


def apply_reviews(flags: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply every valid review request to the flagged series.

    ``flags`` is the output of ``flag_missing_episodes``.  Acceptances add one
    release each (even on unflagged days) and clear the day's flags; 'ALL'
    accepts the day of every row flagged at that moment; ``accepted`` keeps the
    last decision, null where never reviewed.
    """
    parsed = parse_review_requests(requests).filter(F.col("reason").isNull())

    def key(idx: Column) -> Column:
        # Events are ordered by arrival, then request id, then position in the request.
        return F.struct(F.col("received_at"), F.col("request_id"), idx)

    explicit = (
        parsed.filter(F.col("kind") == "list")
        .select("podcast_id", "received_at", "request_id", F.explode("entries").alias("e"))
        .select(
            "podcast_id",
            F.col("e.date").alias("date_text"),
            F.col("e.accepted").alias("accepted"),
            key(F.col("e.idx")).alias("k"),
        )
        .groupBy("podcast_id", "date_text")
        .agg(
            F.count_if("accepted").alias("n_accept"),
            F.min(F.when(F.col("accepted"), F.col("k"))).alias("first_accept"),
            F.max_by("accepted", "k").alias("last_decision"),
            F.max("k").alias("last_key"),
        )
    )
    first_all = (
        parsed.filter(F.col("kind") == "all")
        .groupBy("podcast_id")
        .agg(F.min(key(F.lit(-1))).alias("first_all"))
    )
    day_w = Window.partitionBy("podcast_id", "day")
    rows = (
        flags.withColumn("date_text", F.date_format("day", "yyyy-MM-dd"))
        .withColumn("flagged_on_day", F.sum(F.col("potential_missing_episode").cast("int")).over(day_w))
        .join(explicit, ["podcast_id", "date_text"], "left")
        .join(first_all, "podcast_id", "left")
    )
    all_applies = (
        (F.col("flagged_on_day") > 0)
        & F.col("first_all").isNotNull()
        & (F.col("first_accept").isNull() | (F.col("first_all") < F.col("first_accept")))
    )
    rows = rows.withColumn("all_applies", F.coalesce(all_applies, F.lit(False)))
    n_acc = F.coalesce(F.col("n_accept"), F.lit(0))
    added = n_acc + F.when(F.col("all_applies"), F.col("flagged_on_day")).otherwise(F.lit(0))
    cleared = (n_acc > 0) | F.col("all_applies")
    accepted = F.when(
        F.col("all_applies") & (F.col("last_key").isNull() | (F.col("first_all") > F.col("last_key"))), F.lit(True)
    ).otherwise(F.col("last_decision"))
    return rows.select(
        "podcast_id",
        "row_pos",
        "day",
        accepted.alias("accepted"),
        (F.col("episodes_released") + added).cast("int").alias("episodes_released"),
        (F.col("potential_missing_episode") & ~cleared).alias("potential_missing_episode"),
        "deduced_episodes_released",
    )


def review_status(requests: DataFrame) -> DataFrame:
    """One status row per review request: applied, or rejected with the reason."""
    parsed = parse_review_requests(requests)
    return parsed.select(
        "request_id",
        "podcast_id",
        F.lit("review").alias("stage"),
        F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("rejected")).alias("code"),
        F.coalesce(F.col("reason"), F.col("kind")).alias("detail"),
    )


def still_flagged(reviewed: DataFrame) -> DataFrame:
    """Days still flagged after review, with the show's number of accepted rows."""
    n_acc = reviewed.groupBy("podcast_id").agg(F.count_if(F.col("accepted")).cast("int").alias("n_accepted"))
    days = reviewed.filter("potential_missing_episode").select("podcast_id", "day").distinct()
    return days.join(n_acc, "podcast_id").select(
        "podcast_id", "day", F.date_format("day", "yyyy-MM-dd").alias("date_text"), "n_accepted"
    )
