"""Dated error-rate alerts against a replay of the log, one arrival date after the other."""

import datetime as dt
import uuid
from collections import defaultdict

from showmetrics.session import store_root
from showmetrics.streaming import daily_alerts as D

WIDTH = dt.timedelta(minutes=5)
START = dt.datetime(2024, 3, 1)


def replay(lines):
    """Alerts by plain iteration over (ts, ingested_at, message)."""
    days, seen, windows, closed, alerts = defaultdict(list), set(), defaultdict(list), set(), set()

    def close(start, day):
        statuses = windows[start]
        errors = sum(s >= 500 for s in statuses)
        closed.add(start)
        if errors / len(statuses) > 0.05:
            alerts.add((day, start, len(statuses), errors))

    for line in lines:
        days[line[1].date()].append(line)
    newest = None
    for day in sorted(days):
        for ts, _, message in days[day]:
            newest = ts if newest is None else max(newest, ts)
            start = START + (ts - START) // WIDTH * WIDTH
            if "request " in message and start not in closed and (ts, message) not in seen:
                seen.add((ts, message))
                windows[start].append(int(message.split("status=")[1].split()[0]))
        mark = newest - dt.timedelta(hours=7)
        # A window also closes when no request has reached it: later ones are ignored.
        edge = START
        while edge + WIDTH <= mark:
            if edge not in closed:
                close(edge, day) if edge in windows else closed.add(edge)
            edge += WIDTH
    for start in [w for w in windows if w not in closed]:
        close(start, None)
    return alerts


def request(n, status):
    return f"[metric] request route=/r{n} method=GET status={status} duration_ms=5 request_id=r{n}"


def made_up_log():
    """Five days of invented requests, some delivered twice, some long after their window closed."""
    lines = []
    for n in range(400):
        ts = START + dt.timedelta(minutes=17 * n, seconds=n % 50)
        late = dt.timedelta(minutes=3) if n % 11 else dt.timedelta(hours=[1, 9, 30][n % 3])
        lines.append((ts, ts + late, request(n, 500 if n % 4 == 0 else 200)))
        if n % 5 == 0:
            lines.append((ts, ts + late + dt.timedelta(hours=2), request(n, 500 if n % 4 == 0 else 200)))
        if n % 13 == 0:
            lines.append((ts + dt.timedelta(seconds=1), ts + dt.timedelta(hours=26), request(n + 1000, 503)))
    lines.append((START + dt.timedelta(days=3, hours=20), START + dt.timedelta(days=3, hours=20), "plain text moves the watermark too"))
    return sorted(lines, key=lambda line: line[1])


def run(spark, lines, cuts, files_per_batch=1):
    """Land the lines in pieces that end at ``cuts``, restarting the stream after each piece."""
    base = f"{store_root(spark)}/test-daily-alerts-{uuid.uuid4().hex}"
    for low, high in zip([0, *cuts], [*cuts, len(lines)]):
        piece = spark.createDataFrame(lines[low:high], "ts timestamp, ingested_at timestamp, message string")
        piece.coalesce(1).write.mode("append").parquet(f"{base}/landing")
        query = D.start_daily_error_rate_alerts(spark, f"{base}/landing", f"{base}/sink", f"{base}/checkpoint", files_per_batch=files_per_batch)
        query.awaitTermination()
    rows = D.alerts_at_end(spark, f"{base}/sink").collect()
    found = {(r["trigger_day"], r["window_start"], r["total"], r["errors"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_alerts_equal_a_replay_however_the_lines_are_delivered(spark):
    lines = made_up_log()
    want = replay(lines)
    assert len({day for day, *_ in want}) >= 4 and None in {day for day, *_ in want}
    assert run(spark, lines, []) == want
    assert run(spark, lines, [60, 130, 131, 400]) == want
