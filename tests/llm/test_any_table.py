"""Every operator on tables with nulls, empty and long texts, repeated rows, clashing columns, and no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carestar.llm import decontamination, html_text, mixing, quality_classifier, quality_rules, secrets, simhash, toxicity, url_rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use for columns of their own.
CLASHING = ("doc", "id", "words", "size", "draw", "spans", "clean", "digest", "row", "m", "stratum", "copies", "target", "fingerprint", "keeper", "node", "score")
PROSE = " ".join(f"word{i * 7 % 61}x{i % 13}" for i in range(60))


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    rows = [
        (1, PROSE, "en", "a", 10),
        (1, PROSE, "en", "a", 10),
        (2, PROSE + " end", "en", None, 10),
        (None, PROSE, None, "b", None),
        (None, None, None, None, None),
        (3, "", "en", "a", 0),
        (4, " \n\t ", "en", "b", 4),
        (5, "é" * 30_000 + "\n" + "long " * 60_000, "fr", "c", 330_001),
        (6, "password=abcdef0123456789abcdef end", "en", "c", 35),  # made up for the test
    ]
    table = spark.createDataFrame(rows if request.param == "odd" else [], DOCS)
    return table.withColumns({name: F.lit(name) for name in CLASHING})


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (1, None, None), (2, 0, 1), (3, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, " ".join(PROSE.split()[10:40])), (2, None), (3, "too short"), (None, "")], "item_id long, text string")


def test_one_row_per_document(docs, labels):
    n = docs.count()
    assert simhash.near_duplicate_groups(docs).count() == n
    assert quality_classifier.quality_scores(docs, labels).where("score BETWEEN 0 AND 1").count() == n
    assert toxicity.toxicity_scores(docs, labels).where("score BETWEEN 0 AND 1").count() == n
    assert docs.select(secrets.secret_spans(docs).alias("found")).where("found IS NOT NULL").count() == n
    sizes = mixing.document_sizes(docs)
    assert mixing.with_copies(sizes, mixing.mixing_plan(sizes)).count() == n


def test_stages_keep_columns(docs, labels, benchmark):
    n = docs.count()
    good = quality_rules.good_documents(docs, labels)
    single = simhash.without_near_duplicates(docs)
    unleaked = decontamination.without_benchmark_items(docs, benchmark)
    masked = secrets.without_secrets(docs)
    mixed = mixing.mixed_documents(docs)
    for result in (good, single, unleaked, masked, mixed):
        assert result.columns == docs.columns
    if n:
        assert good.count() == 4  # the others have too few words or repeat one word
        assert sorted(r.doc_id for r in single.collect() if r.text and r.text.startswith(PROSE)) in ([1], [1, 2])
        assert single.where("trim(coalesce(text, '')) IN ('', '\n\t')").count() == 1
        assert unleaked.count() == n - 4
        assert masked.where("text = '[secret] end' AND n_chars = 12").count() == 1 and masked.count() == n
        assert masked.where("text IS NULL").count() == 1
    else:
        assert not any(x.count() for x in (good, single, unleaked, masked, mixed))


def test_pages(spark):
    rules = spark.createDataFrame(url_rules.RULES, "rule string, verdict string")
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (2, "no scheme", ""), (None, "http://org", "<p>x")], "page_id long, url string, html string")
    pages = pages.withColumns({name: F.lit(1) for name in ("host", "path", "rule", "verdict", "text")})
    for table in (pages, pages.limit(0)):
        judged = url_rules.judge_urls(table, rules, keep=("page_id",))
        assert judged.columns == ["page_id", "host", "path", "rule", "verdict"]
        assert judged.where("verdict = 'allow' AND rule IS NULL").count() == table.count()
        assert html_text.rendered(table, "page_id").where("text IS NOT NULL").count() == table.count()
