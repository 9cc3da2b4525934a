"""Physical plans: columns pruned at the scan and no Python evaluation in the jobs."""

import pytest

from textsentiment.plans import cleaning, corpus, ingestion, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [cleaning.clean_full_comments, cleaning.clean_social_posts,
                                   corpus.post_ngrams, ingestion.ingest_all_platforms,
                                   ingestion.request_fetch_summary])
def test_no_python_evaluation(spark, tables_dir, query):
    plan = _plan(query(spark, tables_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scoring_has_no_python_evaluation(spark, tables_dir):
    plan = _plan(scoring.scored_comment_rows(spark, tables_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(cleaning.clean_light_posts(spark, tables_dir))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema
    assert "user_name" not in read_schema[0] and "created_at" not in read_schema[0]


def test_quarantine_filter_reaches_the_scan(spark, tables_dir):
    from textsentiment.sources.corpus import labelled_rows

    plan = _plan(labelled_rows(spark, tables_dir))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "IsNotNull(polarity)" in pushed[0]


def test_payloads_are_not_shuffled(spark, tables_dir):
    for job in (ingestion.response_next_tokens, ingestion.request_fetch_summary,
                ingestion.ingest_all_platforms):
        plan = job(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
        for line in plan.splitlines():
            if "Aggregate" in line or "Join" in line:
                assert " payload#" not in line and "(payload#" not in line, line


def test_command_line_finds_reports():
    import pytest

    from textsentiment.__main__ import find_report

    assert find_report("label_index") is corpus.label_index
    assert find_report("score_comment_files") is scoring.score_comment_files
    with pytest.raises(SystemExit):
        find_report("no_such_report")
    with pytest.raises(SystemExit):
        find_report("read_table")


def test_command_line_scores_csv_files(spark, scratch_dir):
    from textsentiment.__main__ import main
    from textsentiment.operators.models import fit_ngram_model

    # Texts made up for the test.
    rows = spark.createDataFrame([("good day", 4), ("bad day", 0)] * 8, "text string, target int")
    fit_ngram_model(rows, min_doc_freq=1).model.save(f"{scratch_dir}/model")
    with open(f"{scratch_dir}/one.csv", "w", encoding="utf-8") as file:
        file.write("index,text,target\n0,a bad one,0\n1,good good,0\n")
    assert main(["score-csv", f"{scratch_dir}/one.csv", f"{scratch_dir}/model",
                 f"{scratch_dir}/out"]) == 0
    scored = spark.read.parquet(f"{scratch_dir}/out/table").orderBy("ordinal").collect()
    assert [(r.text, r.prediction) for r in scored] == [("good good", 4.0), ("a bad one", 0.0)]
