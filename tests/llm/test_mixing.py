"""Mixing when a source has no words."""

from heliofeed.llm import mixing


def test_a_source_without_words_is_taken_0_times(spark):
    rows = [(1, None, "empty"), (2, " \n", "empty"), (3, "", "empty"), (4, "one two three", "full"), (5, "four", "full")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert all((got[d].source_size, got[d].target, got[d].copies, got[d].taken) == (0, 0, 0, 0) for d in (1, 2, 3))
    assert [got[d].taken for d in (4, 5)] == [3, 1]
    empty = mixing.mix_sources(docs.where("source = 'empty'")).collect()
    assert [r.copies for r in empty] == [0, 0, 0]
