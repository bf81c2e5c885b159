"""Shared, lazily built stages of the export pipeline for one source folder.

Jobs ask a ``Pipeline`` for the stages they need; a stage is built once per
pipeline, so a job that needs several stages plans them over the same scans.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showmetrics.operators import episodes as E
from showmetrics.operators import reviews as R
from showmetrics.operators import series as S
from showmetrics.operators import windows as Wn
from showmetrics.plans.stored import input_files, stored_uploads
from showmetrics.session import checkpoint_root, prepare
from showmetrics.sources import exports as X
from showmetrics.sources.feeds import classify_feeds, episodes_from_feeds
from showmetrics.sources.store import namespace_for
from showmetrics.tables import load


def _fingerprint(spark: SparkSession, root: str) -> int:
    return hash(tuple(input_files(spark, root)))


class Pipeline:
    """Stages of the export pipeline over one folder of input tables.

    ``Pipeline.of`` returns the same pipeline for the same session and inputs, so
    jobs run one after another reuse the stages already materialised (the stored
    series, resolved episodes, model inputs) instead of recomputing them from the
    raw lines.  The key includes a fingerprint of the input files (names, sizes
    and modification times), so changed inputs get a fresh pipeline.
    """

    _open: dict = {}

    def __init__(self, spark: SparkSession, root: str, exports: DataFrame | None = None):
        """``exports``, rows of the exports table, limits the pipeline to those uploads."""
        self.spark = prepare(spark)
        self.root = root
        self.namespace = namespace_for(root)
        self.uploads = exports
        self._memo: dict = {}

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "Pipeline":
        key = (id(spark._jsparkSession), root.rstrip("/"), _fingerprint(spark, root))
        found = cls._open.get(key)
        if found is None:
            found = cls._open[key] = cls(spark, root)
        return found

    def memo(self, name: str, build):
        """Build a named stage once per pipeline."""
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def table(self, name: str) -> DataFrame:
        return load(self.spark, self.root, name)

    # --- exports -------------------------------------------------------------
    @cached_property
    def exports(self) -> DataFrame:
        return self.table("exports") if self.uploads is None else self.uploads

    @cached_property
    def lines(self) -> DataFrame:
        """Export lines as stored; the parsers count repeated copies of a line once."""
        lines = self.table("export_lines")
        return lines if self.uploads is None else X.lines_of(lines, self.uploads)

    @cached_property
    def headers(self) -> DataFrame:
        return X.canonicalize_headers(self.lines)

    @cached_property
    def parsed(self) -> DataFrame:
        return X.parse_exports(self.exports, self.lines)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once as files in the shared checkpoint folder and read it from there.

        Stages used by several later steps are materialised so they are not
        recomputed from the raw lines for every use, and a lost executor only
        costs the work after the last materialised stage.
        """
        path = f"{checkpoint_root(self.spark)}/stage-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def clean(self) -> DataFrame:
        """Dates and counts of the usable rows; the extra columns are left in the lines."""
        return self.materialize(S.clean_series(self.parsed.drop("extras")))

    @cached_property
    def cadence(self) -> DataFrame:
        return S.series_cadence(self.clean)

    @cached_property
    def validated(self) -> DataFrame:
        return S.validate_exports(self.exports, self.headers, self.cadence, S.span_days(self.clean))

    @cached_property
    def stored(self) -> tuple[DataFrame, DataFrame]:
        """Outcomes and series as stored, with the lines of new uploads taken in."""
        return stored_uploads(self)

    @cached_property
    def status(self) -> DataFrame:
        return self.stored[0] if self.uploads is None else self.validated

    @cached_property
    def days(self) -> DataFrame:
        """Daily means of every export with the extra columns; the lines are parsed once for them."""
        return self.materialize(S.collapse_to_day(self.materialize(S.clean_series(self.parsed))))

    @cached_property
    def resampled(self) -> DataFrame:
        return S.resample_daily(self.days)

    @cached_property
    def chosen(self) -> DataFrame:
        return S.newest_accepted(self.status, self.exports)

    @cached_property
    def series(self) -> DataFrame:
        """The stored series of every show: its newest accepted export's rows."""
        return self.stored[1] if self.uploads is None else self.materialize(self.series_of(self.chosen))

    def series_of(self, chosen: DataFrame) -> DataFrame:
        """The series that the chosen exports give their shows."""
        irregular = chosen.filter(F.col("status") == "resampled").select("export_id")
        resampled = S.interpolate_daily(S.daily_means(self.clean.join(irregular, "export_id", "left_semi")))
        return S.series_rows(chosen, self.clean, resampled)

    # --- episodes ------------------------------------------------------------
    @cached_property
    def fetches(self) -> DataFrame:
        return classify_feeds(self.table("feed_fetches"))

    @cached_property
    def feed_rows(self) -> DataFrame:
        return episodes_from_feeds(self.table("feed_fetches"))

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.table("episode_snapshots")

    @cached_property
    def as_of(self) -> DataFrame:
        """Per show with a stored series: the upload time of its stored export."""
        return self.chosen.join(self.exports.select("export_id", "uploaded_at"), "export_id").select(
            "podcast_id", F.col("uploaded_at").alias("as_of")
        )

    @cached_property
    def sources(self) -> DataFrame:
        return self.materialize(E.resolve_sources(self.as_of, self.fetches, self.snapshots))

    @cached_property
    def episodes(self) -> DataFrame:
        # Only the documents that a show uses are taken apart.
        used = self.sources.filter(F.col("source") == "feed").select("fetch_id")
        feeds = episodes_from_feeds(self.table("feed_fetches").join(used, "fetch_id", "left_semi"))
        return self.materialize(E.resolve_episodes(self.sources, feeds, self.snapshots))

    @cached_property
    def per_day(self) -> DataFrame:
        return E.episodes_per_day(self.episodes)

    @cached_property
    def attached(self) -> DataFrame:
        """The series with release counts and titles per row."""
        return E.attach_episodes(self.series, self.per_day)

    # --- spikes and missing episodes -----------------------------------------
    @cached_property
    def spikes(self) -> DataFrame:
        return Wn.detect_spikes(self.attached)

    @cached_property
    def flags(self) -> DataFrame:
        return R.flag_missing_episodes(self.spikes)

    @cached_property
    def daily(self) -> DataFrame:
        """The enriched series: releases, rolling statistics, spikes, flags and seasonality."""
        return Wn.seasonality(self.flags)

    def daily_until(self, history: DataFrame) -> DataFrame:
        """The enriched series as it was when only the rows of ``history`` were known."""
        return Wn.seasonality(R.flag_missing_episodes(Wn.detect_spikes(E.attach_episodes(history, self.per_day))))

    @cached_property
    def reviewed(self) -> DataFrame:
        return R.apply_reviews(self.flags, self.table("review_requests"))
