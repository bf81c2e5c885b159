from showmetrics.llm import queries


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_exact_document_groups_equal_sql(spark, data_dir, run_sql):
    found = queries.exact_document_groups(spark, f"{data_dir}/sf0.001")
    assert _rows(found) == sorted(run_sql(queries.EXACT_DOCUMENT_GROUPS_SQL, "documents"))
