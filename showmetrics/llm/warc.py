"""Web captures as WARC archives with a globally ordered index.

Captures are written as WARC/1.1 records: a response with the payload, or a
revisit that names an earlier response with the same payload.  Spark's text
writer produces the files; the two line breaks that end a record are its line
separator.  Archives are compressed as a whole.

Reading the archives back gives one index run per archive, sorted by URL key and
capture time.  The runs are merged as an external merge sort does: the key space
is cut into ranges, and each range merges its share of all runs with a loser
tree, which needs one comparison per level for each entry.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showmetrics.sources.shared import shared_folder, written

SMALLEST_REVISIT = 100  # bytes; smaller payloads are always stored
ARCHIVE_RECORDS = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "url_key string, at timestamp, id long, record_type string, refers_to long, payload_bytes long, payload_digest string"


def with_originals(captures: DataFrame) -> DataFrame:
    """Add ``digest`` and ``original``: the smallest id with the same payload, for payloads worth a revisit."""
    known = captures.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    groups = (
        known.filter(F.col("size") >= SMALLEST_REVISIT)
        .groupBy("digest", "size")
        .agg(F.min("id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return known.join(groups.drop("n"), ["digest", "size"], "left")


def record(revisit: Column) -> Column:
    """The text of one WARC record, without the line breaks that end it."""

    def lines(*parts: Column | str) -> Column:
        return F.concat(*(part if isinstance(part, Column) else F.lit(part) for part in parts))

    http = lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ", F.col("size").cast("string"), "\r\n\r\n")
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    name = lambda number: lines("<urn:capture:", F.col(number).cast("string"), ">")
    return lines(
        "WARC/1.1\r\nWARC-Type: ",
        F.when(revisit, "revisit").otherwise("response"),
        "\r\nWARC-Record-ID: ",
        name("id"),
        "\r\nWARC-Date: ",
        F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "\r\nWARC-Target-URI: ",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"),
        "\r\nWARC-Payload-Digest: sha256:",
        F.col("digest"),
        F.when(revisit, lines("\r\nWARC-Profile: ", PROFILE, "\r\nWARC-Refers-To: ", name("original"))).otherwise(""),
        "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ",
        F.octet_length(block).cast("string"),
        "\r\n\r\n",
        block,
    )


def write_archives(captures: DataFrame) -> str:
    """Write captures (``id``, ``url``, ``payload``, ``at``) as WARC files; returns their folder."""
    folder = shared_folder(captures.sparkSession, "warc")
    revisit = F.coalesce(F.col("original") != F.col("id"), F.lit(False))
    (
        with_originals(captures)
        .select(record(revisit).alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("maxRecordsPerFile", ARCHIVE_RECORDS)
        .option("compression", "gzip")
        .text(folder)
    )
    return folder


def url_key(url: str) -> str:
    """The sort key of a URL: host labels from the top down, then path and query, in lower case."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    labels = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{labels}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _fields(data: memoryview, at: int, end: int) -> dict[str, str]:
    lines = bytes(data[at:end]).decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def read_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive, each found by the length that the one before it states."""
    at, view = 0, memoryview(content)
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        head = _fields(view, at, end)
        body, at = end + 4, end + 4 + int(head["content-length"])
        inner = content.index(b"\r\n\r\n", body)
        http = _fields(view, body, inner)
        payload = view[inner + 4 : at]
        response = head["warc-type"] == "response"
        yield {
            "url_key": url_key(head["warc-target-uri"]),
            "at": pd.Timestamp(head["warc-date"]).tz_localize(None),
            "id": int(head["warc-record-id"].strip("<>").rpartition(":")[2]),
            "record_type": head["warc-type"],
            "refers_to": None if response else int(head["warc-refers-to"].strip("<>").rpartition(":")[2]),
            "payload_bytes": len(payload) if response else int(http["content-length"]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if response else head["warc-payload-digest"].partition(":")[2],
        }
        at += 4


def index_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One sorted index run per archive (``run`` is its file)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for file, content in zip(files.column("path"), files.column("content")):
                rows = sorted(read_archive(gzip.decompress(content.as_py())), key=lambda r: (r["url_key"], r["at"], r["id"]))
                if rows:
                    table = pd.DataFrame(rows).astype({"refers_to": "Int64"})
                    table.insert(0, "run", file.as_py())
                    times = pa.array(table["at"], pa.timestamp("us", "UTC"))
                    batch = pa.RecordBatch.from_pandas(table, preserve_index=False)
                    yield batch.set_column(batch.schema.get_field_index("at"), "at", times)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return archives.mapInArrow(run, f"run string, {INDEX}")


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Inner nodes keep the run that lost their match; only the matches on the
    winner's path are played again after it moves on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    places = [0] * len(runs)
    heads: list[tuple | None] = [run[0] if run else None for run in runs] + [None] * (size - len(runs))
    beats = lambda a, b: heads[b] is None or (heads[a] is not None and heads[a] <= heads[b])
    winners = [0] * size + list(range(size))
    losers = [0] * size
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if size > 1 else 0
    while runs and heads[winner] is not None:
        yield heads[winner]
        places[winner] += 1
        heads[winner] = runs[winner][places[winner]] if places[winner] < len(runs[winner]) else None
        node = (winner + size) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merged_index(runs: DataFrame) -> DataFrame:
    """All index entries in one global order of URL key, capture time and id.

    ``part`` numbers the ranges in key order, ``place`` the entries in a range.
    """
    keys = ["url_key", "at", "id"]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True) if batches else None
        if rows is None or rows.empty:
            return
        runs = [list(zip(*(some[k] for k in keys), some.index)) for _, some in rows.groupby("run", sort=True)]
        order = [entry[-1] for entry in merge_runs(runs)]
        found = rows.loc[order].drop(columns="run")
        found["place"] = range(len(found))
        yield found

    return (
        runs.repartitionByRange(*keys)
        .sortWithinPartitions("run", *keys)  # each run's share arrives as it was written
        .withColumn("part", F.spark_partition_id())
        .mapInPandas(merge, f"{INDEX}, part int, place long")
    )


def archive(captures: DataFrame) -> DataFrame:
    """Write captures as WARC files, read them back and return their merged index.

    ``captures`` has ``id`` (unique), ``url``, ``payload`` (text; null counts as
    empty) and ``at``, the capture time.  Of equal payloads of at least
    ``SMALLEST_REVISIT`` bytes, the one with the smallest id is stored and the
    others refer to it.  A null URL is an empty one.  Rows without an id are not
    captures and are left out.  An empty table gives an empty index.
    """
    known = captures.filter("id is not null").select("id", "url", F.coalesce("payload", F.lit("")).alias("payload"), "at")
    runs = written(index_runs(captures.sparkSession, write_archives(known)), "index-runs")
    return merged_index(runs)
