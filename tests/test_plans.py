"""Physical plan checks: lookups are broadcast, Python runs only where intended, filters reach the scan."""

import re

from lawsift.plans import assembly as A
from lawsift.plans import suggestions as S


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_suggestion_plan_is_jvm_only_with_broadcast_lookups(spark, sf001, capsys):
    text = plan_text(S.suggestions(spark, sf001), capsys)
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert text.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in text
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(group_id\)", text)


def test_assembly_plan_uses_only_the_xml_helpers(spark, sf001, capsys):
    text = plan_text(A.assemble_documents(spark, sf001), capsys)
    # The job returns what it wrote: the read-back plan is a plain scan.
    assert "ArrowEvalPython" not in text
    status = A._status(A.tables(spark, sf001))
    from lawsift.operators import assembly as ops

    text = plan_text(ops.assembled_documents(status), capsys)
    helpers = set(re.findall(r"_(\w+)_udf\(", text))
    assert helpers == {"well_formed", "splice"}


def test_link_exclusions_reach_the_scan(spark, sf001, capsys):
    text = plan_text(A.eligible_links(spark, sf001), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*Not\(EqualTo\(link_type_id,148\)\)", text)


def test_key_only_reports_do_not_read_texts(spark, sf001, capsys):
    text = plan_text(A.ordered_fragments(spark, sf001), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and not any("xml_content" in s or "top_text" in s for s in schemas)


def test_broadcast_only_within_bounds(spark):
    from lawsift.operators.common import bounded_broadcast, lookup_sizes

    small = spark.createDataFrame([(i, "x" * 10) for i in range(10)], "k int, v string")
    assert lookup_sizes(small=small)["small"][0] == 10
    marked = bounded_broadcast(max_rows=5, max_bytes=10**9, a=small)["a"]
    assert marked is small
    marked = bounded_broadcast(max_rows=100, max_bytes=50, b=small)["b"]
    assert marked is small
    marked = bounded_broadcast(max_rows=100, max_bytes=10**9, c=small)["c"]
    assert marked is not small


def test_hub_joins_are_split_when_skewed(spark, sf001, capsys):
    from lawsift.operators import assembly as ops

    # Thresholds scaled down to this data size, so the hub partitions count as skewed.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = ops.assembled_documents(A._status(A.tables(spark, sf001)))
        df.collect()
        df.explain()
        text = capsys.readouterr().out
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "isFinalPlan=true" in text
    assert "SortMergeJoin(skew=true)" in text
