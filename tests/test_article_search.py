"""The article index against a walk through each article's DOM, and phrases against its text."""

import unicodedata
from collections import defaultdict
from xml.dom import minidom

from lawsift.operators import article_search as S
from lawsift.plans import article_search as P, assembly


def words_of(content):
    """Words of an article in order, from its DOM."""

    def text(node):
        if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
            return node.data
        inside = "".join(map(text, node.childNodes))
        return f" {inside} " if node.nodeType == node.ELEMENT_NODE else inside

    data = text(minidom.parseString(f"<r>{content}</r>".encode()).documentElement)
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in data)
    return [word.lower() for word in kept.split(" ") if word]


def indexed(articles):
    places = defaultdict(list)
    for key, content in articles.items():
        for at, word in enumerate(words_of(content), start=1):
            places[word, *key].append(at)
    counts = defaultdict(int)
    for word, *_ in places:
        counts[word] += 1
    return {(*key, tuple(at), counts[key[0]]) for key, at in places.items()}


def rows(index):
    return [(r.term, r.module_id, r.id, tuple(r.positions), r.articles) for r in index.collect()]


def test_index_of_all_articles(spark, sf0001):
    articles = {(r.module_id, r.id): r.content for r in assembly.assemble_documents(spark, sf0001).collect()}
    got = rows(P.build_article_search_index(spark, sf0001))
    assert len(got) == len(set(got)) and set(got) == indexed(articles)


# Made-up articles with entities, comments, marks, other digits and no words at all.
ARTICLES = {
    (1, 1): "<d><p>Срок 5.1</p>срок</d>",
    (1, 2): "<d>a&amp;b &#1078;ук ело́ x<!-- not y -->z <![CDATA[<in>]]>side <b t='attr'>bo</b>ld ٥٤ ²</d>",
    (1, 3): "<d><p/> -- </d>",
    (1, 4): "to be or not to be",
    (1, 5): "not to be to",
}


def made_up(spark):
    articles = spark.createDataFrame([(*k, c) for k, c in ARTICLES.items()] + [(2, 1, None)], "module_id int, id long, content string")
    return S.with_article_counts(S.index_entries(articles))


def test_index_of_unusual_articles(spark):
    got = rows(made_up(spark))
    assert len(got) == len(set(got)) and set(got) == indexed(ARTICLES)
    assert {("срок", 1, 1, (1, 4), 1), ("xz", 1, 2, (5,), 1), ("side", 1, 2, (7,), 1), ("٥٤", 1, 2, (10,), 1)} <= set(got)


def test_phrases(spark):
    index = made_up(spark)
    for phrase in ("to be", "TO, be!", "be", "to be or not to be", "be to", "be or be", "5 1", "absent to", "--"):
        terms, want = words_of(phrase), {}
        for (_, article), content in ARTICLES.items():
            text = words_of(content)
            places = [i + 1 for i in range(len(text)) if terms and text[i : i + len(terms)] == terms]
            want |= {article: places} if places else {}
        assert {r.id: r.places for r in S.articles_with_phrase(index, phrase).collect()} == want
