import datetime as dt

from showmetrics.sources import exports as X


def lines_df(spark, files):
    rows = []
    for export_id, lines in files.items():
        for i, line in enumerate(lines):
            rows.append(("show-" + str(export_id), export_id, i, line))
    return spark.createDataFrame(rows, "podcast_id string, export_id bigint, line_no int, line string")


def exports_df(spark, ids, mode=None):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i, "show-" + str(i), f"show-{i}/{i}.csv", t + dt.timedelta(hours=i), mode) for i in ids],
        "export_id bigint, podcast_id string, file_name string, uploaded_at timestamp, mode string",
    )


def test_headers_aliases_bom_quotes_and_missing(spark):
    files = {
        1: ['﻿"Download Date" ; Total_Downloads;Campaign'],
        2: ["Plays,DATETIME,Campaign"],
        3: ["downloads_total, Report Date ,Notes,"],
    }
    h = {r["export_id"]: r for r in X.canonicalize_headers(lines_df(spark, files)).collect()}
    assert h[1]["delimiter"] == ";" and h[1]["date_pos"] == 0 and h[1]["count_pos"] == 1
    assert h[1]["extra_names"] == ["Campaign"] and h[1]["ok"]
    assert h[2]["count_pos"] is None and not h[2]["ok"] and h[2]["extra_names"] == ["Plays", "Campaign"]
    assert h[3]["date_pos"] == 1 and h[3]["count_pos"] == 0 and h[3]["extra_names"] == ["Notes", ""]


def test_trim_cells_follows_csv_quoting(spark):
    files = {1: ["date,downloads,Notes", '2024-01-01,"1,234"," a ""b"", c "', '2024-01-02,,""', "   ", "2024-01-03,  ,"]}
    cells = {(r["line_no"], r["pos"]): r["value"] for r in X.trim_cells(lines_df(spark, files)).collect()}
    assert cells[(1, 1)] == "1,234"
    assert cells[(1, 2)] == 'a "b", c'
    assert cells[(2, 1)] is None and cells[(2, 2)] is None
    assert (3, 0) not in cells  # blank line
    assert cells[(4, 1)] == "" and cells[(4, 2)] is None


def test_parse_counts_accepts_numbers_only(spark):
    raw = ["1,234", "1 234", "1234.0", "-5", "1e3", "n/a", "NaN", "inf", "1.2.3", ""]
    files = {1: ["date,downloads"] + [f'2024-01-01,"{v}"' for v in raw]}
    got = {r["line_no"]: r["downloads"] for r in X.parse_counts(exports_df(spark, [1]), lines_df(spark, files)).collect()}
    assert [got[i + 1] for i in range(len(raw))] == [1234.0, 1234.0, 1234.0, -5.0, 1000.0, None, None, None, None, None]


def test_parse_dates_forms_and_day_first(spark):
    files = {
        1: ["date,downloads", "2024-03-05,1", "2024-03-05T10:11:12Z,1", "2024-03-05 10:11:12,1", "2021-02-30,1", "junk,1"],
        2: ["date,downloads", "03/04/2024,1", "25/04/2024,1"],
        3: ["date,downloads", "03/04/2024,1"],
    }
    rows = X.parse_dates(exports_df(spark, [1, 2, 3]), lines_df(spark, files)).collect()
    got = {(r["export_id"], r["line_no"]): (r["ts"], r["day_first"]) for r in rows}
    assert got[(1, 1)][0] == dt.datetime(2024, 3, 5)
    assert got[(1, 2)][0] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert got[(1, 3)][0] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert got[(1, 4)][0] is None and got[(1, 5)][0] is None
    assert got[(2, 1)] == (dt.datetime(2024, 4, 3), True)
    assert got[(3, 1)] == (dt.datetime(2024, 3, 4), False)


def test_impossible_slash_dates_do_not_decide_the_order(spark):
    files = {
        1: ["date,downloads", "31/31/2020,1", "03/04/2024,1", "11/29/2025,1"],
        2: ["date,downloads", "13/02/2020,1", "11/29/2025,1", "03/04/2024,1", "31/31/2020,1"],
    }
    rows = X.parse_dates(exports_df(spark, [1, 2]), lines_df(spark, files)).collect()
    got = {(r["export_id"], r["line_no"]): (r["ts"], r["day_first"]) for r in rows}
    assert [got[(1, i)] for i in (1, 2, 3)] == [(None, False), (dt.datetime(2024, 3, 4), False), (dt.datetime(2025, 11, 29), False)]
    assert [got[(2, i)][0] for i in (1, 2, 3, 4)] == [
        dt.datetime(2020, 2, 13), dt.datetime(2025, 11, 29), dt.datetime(2024, 4, 3), None,
    ]
    assert got[(2, 1)][1] is True


def test_lines_from_files_round_trip(spark, tmp_path):
    folder = tmp_path / "show-9"
    folder.mkdir()
    (folder / "9.csv").write_text('Date;Downloads\n2024-01-01;"1 234"\r\n2024-01-02;5\n', encoding="utf-8")
    lines = X.lines_from_files(spark, str(tmp_path / "*" / "*.csv"))
    got = sorted((r["podcast_id"], r["export_id"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [("show-9", 9, 0, "Date;Downloads"), ("show-9", 9, 1, '2024-01-01;"1 234"\r'), ("show-9", 9, 2, "2024-01-02;5")]
    parsed = X.parse_exports(exports_df(spark, [9]), lines).orderBy("line_no").collect()
    assert [r["downloads"] for r in parsed] == [1234.0, 5.0]


def test_every_line_is_read_by_its_own_header(spark):
    files = {1: ["Day;Downloads;Note", "2024-02-29T10:00:00Z;1 000; a "], 2: ["Note,Downloads,Date", "b,7,13/02/2024"], 3: ["x,y", "1,2"]}
    parsed = X.parse_exports(exports_df(spark, files), lines_df(spark, files)).collect()
    rows = {r["export_id"]: (r["ts"], r["downloads"], r["extras"]) for r in parsed}
    assert rows == {1: (dt.datetime(2024, 2, 29, 10), 1000.0, {"Note": "a"}), 2: (dt.datetime(2024, 2, 13), 7.0, {"Note": "b"})}


def test_filters_on_parsed_cells_parse_nothing_again(spark, capsys):
    lines = spark.createDataFrame(
        [("a", 1, 0, "Date,Downloads"), ("a", 1, 1, "13/02/2020,5"), ("a", 1, 2, "11/29/2025,6"), ("a", 1, 3, "2020-02-30,7")],
        "podcast_id string, export_id bigint, line_no int, line string",
    )
    exports = spark.createDataFrame([(1, "a")], "export_id bigint, podcast_id string")
    rows = X.parse_exports(exports, lines).filter("ts is not null and downloads is not null")
    found = {r["line_no"]: (str(r["day"]), r["downloads"]) for r in rows.selectExpr("line_no", "date(ts) day", "downloads").collect()}
    assert found == {1: ("2020-02-13", 5.0), 2: ("2025-11-29", 6.0)}
    rows.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter (" in line]
    assert filters and not any("RLIKE" in line for line in filters)


def test_only_the_cells_of_used_columns_are_trimmed(spark):
    lines = lines_df(spark, {1: ["Date,Downloads,Note", '13/02/2025," 7 ",x']})
    rows = X.parse_exports(exports_df(spark, [1]), lines).drop("extras")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    fields = [step for step in plan.splitlines() if "regexp_extract_all(" in step]
    assert fields and not any("transform(" in step for step in fields)
    assert [(str(r["ts"])[:10], r["downloads"]) for r in rows.collect()] == [("2025-02-13", 7.0)]
