"""The job runners as a user calls them: outputs land where they should and add up."""

import pytest

from lawsift.plans import assembly, suggestions, suggestions_sql
from lawsift.sources.tables import read_table
from oracle import assert_same_rows


def test_suggestion_job_outputs(spark, sf0001, scratch):
    run = suggestions.run_suggestion_job(spark, sf0001, scratch)
    table = spark.read.parquet(run.suggestions_path)
    assert table.count() == run.count
    assert spark.read.parquet(run.payloads_path).count() == run.count
    suggestions.run_suggestion_job(spark, sf0001, scratch)
    history = spark.read.parquet(run.run_history_path).collect()
    assert [r.suggestion_count for r in history] == [run.count, run.count]


def test_incremental_runs_extend_the_table_of_a_full_run(spark, sf0001, scratch):
    for name in ("law_documents", "roman_numerals", "law_weights", "doc_name_templates", "phrase_dictionary"):
        rows = read_table(spark, sf0001, name)
        earlier = rows.where("doc_id % 2 = 0") if name == "law_documents" else rows
        earlier.write.parquet(f"{scratch}/earlier/{name}.parquet")
    first = suggestions.run_suggestion_job(spark, f"{scratch}/earlier", scratch)
    added = suggestions.run_suggestion_job(spark, sf0001, scratch, incremental=True)
    again = suggestions.run_suggestion_job(spark, sf0001, scratch, incremental=True)
    table = spark.read.parquet(first.suggestions_path)
    assert min(first.count, added.count) > 0 and again.count == 0
    assert table.count() == first.count + added.count
    assert spark.read.parquet(added.run_history_path).count() == 3
    assert_same_rows(table, sf0001, suggestions_sql.BUILD_SUGGESTIONS_SQL)


def test_dated_suggestion_run_reads_documents_in_force(spark, sf0001, scratch):
    full = suggestions.run_suggestion_job(spark, sf0001, scratch + "/all")
    dated = suggestions.run_suggestion_job(spark, sf0001, scratch + "/dated", run_date=suggestions.DEFAULT_RUN_DATE)
    assert dated.count <= full.count


def test_assembly_job_covers_every_article(spark, sf0001, scratch):
    run = assembly.run_assembly_job(spark, sf0001, scratch)
    roots = read_table(spark, sf0001, "root_docs").count()
    assert run.assembled(spark).count() + run.rejects(spark).count() == roots
    keys = read_table(spark, sf0001, "root_docs").select("module_id", "id").limit(5)
    some = assembly.run_assembly_job(spark, sf0001, scratch + "/some", keys=keys)
    assert some.assembled(spark).count() + some.rejects(spark).count() == 5


def test_kafka_record_layout(spark):
    from lawsift.sources.sinks import kafka_records

    rows = spark.createDataFrame([("abc", "law_article", "send_to_analyze", "{}")], "id string, procedure_type string, consumer_type string, value string")
    rec = kafka_records(rows).collect()[0]
    assert rec.key == "abc" and rec.value == "{}"
    assert [(h.key, bytes(h.value).decode()) for h in rec.headers] == [
        ("procedure_type", "law_article"),
        ("consumer_type", "send_to_analyze"),
    ]


def test_command_line(spark, sf0001, scratch):
    from lawsift.__main__ import main

    assert "suggestions in" in main(["suggestions", "--tables", sf0001, "--out", scratch + "/s"], spark=spark)
    assert "rejects in" in main(["updates", "--tables", sf0001, "--out", scratch + "/u"], spark=spark)
    assert "run 1 in" in main(["assembly", "--incremental", "--tables", sf0001, "--out", scratch + "/a"], spark=spark)
    out = main(["report", "link_hub_fanout", "--tables", sf0001, "--out", scratch + "/r"], spark=spark)
    assert spark.read.parquet(scratch + "/r/link_hub_fanout").count() > 0 and "link_hub_fanout" in out


def test_a_topic_replaces_the_inbox():
    from lawsift.__main__ import parse_args

    rest = ["--out", "o", "--checkpoint", "c"]
    args = parse_args(["stream-history", "--topic", "factoids", "--servers", "broker:9092", *rest])
    assert (args.inbox, args.topic, args.servers) == (None, "factoids", "broker:9092")
    for wrong in (["--topic", "factoids"], [], ["--topic", "factoids", "--inbox", "i"]):
        with pytest.raises(SystemExit):
            parse_args(["stream-updates", *wrong, *rest])
