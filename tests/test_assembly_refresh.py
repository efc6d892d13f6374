"""The table that incremental runs keep, against full runs over what each run sees."""

from pyspark.sql import functions as F

from lawsift.operators import assembly as A
from lawsift.plans import assembly as P
from lawsift.plans import assembly_refresh as R


def full_run(t):
    """Each article's start text with its fragment rows, and what a full run assembles."""
    fragments = A.fragments_of_paths(A.fragment_paths(A.eligible_links(t.links, t.link_types), t.roots), t.parts, True)
    starts = t.roots.select(*A.ROOT_KEY, F.coalesce("xml_content", "content").alias("start")).collect()
    sources = {(r.module_id, r.id): {r.start} for r in starts}
    for r in fragments.drop("well_formed").collect():
        sources[r.module_id, r.id].add(tuple(r))
    docs = A.assembled_documents(A.assembly_status(t.roots, A.fragment_lists(fragments)))
    return sources, {(r.module_id, r.id): r.content for r in docs.collect()}


def test_only_affected_articles_are_rebuilt(spark, sf0001, scratch):
    given = P.tables(spark, sf0001)
    third = F.col("id") % 3 == 0
    runs = [
        given._replace(links=given.links.where("link_id % 4 != 0")),
        given._replace(links=given.links.where("link_id % 4 != 0")),  # nothing changed
        given._replace(parts=given.parts.withColumn("top_text", F.when(~third, F.col("top_text")))),
        given._replace(roots=given.roots.where(~third), link_types=given.link_types.where("link_type_id % 2 = 1")),
        given,
    ]
    want, before = {}, {}
    for run, tables in enumerate(runs, start=1):
        for _ in range(2 if run in (1, 3) else 1):  # some runs are repeated
            R.refresh_articles(spark, tables, scratch, run)
        sources, docs = full_run(tables)
        want = {k: (text, want[k][1] if k in want and sources[k] == before.get(k) else run) for k, text in docs.items()}
        before = sources
        got = {(r.module_id, r.id): (r.content, r.built_run) for r in R.current_articles(spark, scratch).collect()}
        assert got == want
        rejected = {(r.module_id, r.id) for r in R.rejected_articles(spark, scratch).collect()}
        assert rejected == set(sources) - set(docs)
    history = {(r.run, r.outcome): r.articles for r in R.run_history(spark, scratch).collect()}
    assert not any(run == 2 for run, _ in history) and history[4, "deleted"] and history[5, "built"]


def test_change_that_no_article_sees_builds_nothing(spark, scratch):
    """A made-up chain 1 -> 2 -> 3 -> 4: part 4 is three links away, and a new link leads nowhere."""
    roots = spark.createDataFrame([(1, 1, '<artblock num="1"/>', None)], "id long, module_id int, xml_content string, content string")
    text = "id long, module_id int, xml_content string, content string, top_text string, doc_name string"
    types = spark.createDataFrame([(1, True, "part")], "link_type_id int, is_part boolean, name string")
    link = "link_id long, module_from int, id_from long, module_to int, id_to long, link_type_id int, num int"

    def tables(last, *more):
        parts = spark.createDataFrame([(i, 1, f"<p>{i}</p>", None, None, None) for i in (2, 3)] + [(4, 1, last, None, None, None)], text)
        links = spark.createDataFrame([(i, 1, i, 1, i + 1, 1, 1) for i in (1, 2, 3)] + list(more), link)
        return P.ArticleTables(roots, links, types, parts)

    R.refresh_articles(spark, tables("<p>4</p>"), scratch, 1)
    R.refresh_articles(spark, tables("<p>new</p>", (9, 1, 1, 1, 99, 1, 1)), scratch, 2)
    assert [tuple(r) for r in R.current_articles(spark, scratch).collect()] == [(1, 1, '<artblock num="1"/><p>3</p><p>2</p>', 1)]
    assert R.run_history(spark, scratch).where("run = 2").count() == 0
    assert R.next_run(spark, scratch) == 2 and R.next_run(spark, scratch + "/new") == 1
