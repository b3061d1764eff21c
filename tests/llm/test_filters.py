"""Filters judge every row by its own text, also if rows share an id or have none."""

from loanbook.llm import decontaminate, line_dedup, mixing, near_duplicates, outliers, pseudonyms, shards


def kept_texts(docs, kept):
    assert kept.columns == docs.columns
    return sorted(r.text for r in kept.select("text").collect())


def test_quality_filter_keeps_a_good_row_beside_a_bad_one_of_the_same_id(documents, words):
    good = [words(60, i) for i in range(4)]
    docs = documents([(1, good[0]), (1, "too short"), (None, good[1]), (None, "short"), (2, good[2]), (2, good[2])])
    assert kept_texts(docs, outliers.keep_good(docs)) == sorted([good[0], good[1], good[2], good[2]])


def test_one_row_of_each_class_stays(documents, words):
    text, other, third = words(60, 1), words(60, 2), words(60, 3)
    docs = documents([(1, text), (1, text), (None, text), (1, other), (None, third), (4, third)]).withColumnRenamed("key", "row")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept_texts(docs, kept) == sorted([text, other, third])
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [1, 1, 4]  # a row with an id goes first


def test_only_rows_with_a_benchmark_passage_go(spark, documents, words):
    item, other = words(30, 1), words(30, 2)
    docs = documents([(1, item), (1, other), (None, item), (None, other), (3, None)])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontaminate.remove_contaminated(docs, benchmark).select("text").collect()
    assert sorted(str(r.text) for r in kept) == sorted([other, other, "None"])


def test_columns_named_like_those_of_the_operators_stay(spark, documents):
    names = ["_id", "_source", "_key", "_rank", "_found", "_place", "_n"]
    docs = documents([(1, "one line of six words here"), (2, "mail me at a@b.example")]).selectExpr(
        "*", *[f"'{name} ' || doc_id as {name}" for name in names])
    results = {
        "shard": shards.interleave(docs, "source", "doc_id", 2), "copy": mixing.mix_sources(docs, row_id="_id", scale=20.0),
        "removed_lines": line_dedup.remove_repeated_lines(docs), "replaced": pseudonyms.pseudonymize(docs, "text", "key")}
    for added, result in results.items():
        assert result.columns[:len(docs.columns)] == docs.columns and added in result.columns
        rows = result.collect()
        assert {r.doc_id for r in rows} == {1, 2}
        assert all(r[name] == f"{name} {r.doc_id}" for r in rows for name in names)
