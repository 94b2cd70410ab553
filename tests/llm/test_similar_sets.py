"""Near duplicates with ids that use all 64 bits."""

from heliofeed.llm.similar_sets import near_duplicates


def test_large_and_negative_ids(spark):
    text = " ".join(f"word{i}" for i in range(60))
    top = 2**63 - 1
    rows = [(top, text), (top - 5, text + " end"), (top - 9, "another text of its own"), (-top, text.replace("word", "other")),
            (-top + 3, text.replace("word", "other") + " end")]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {top: top - 5, top - 5: top - 5, top - 9: top - 9, -top: -top, -top + 3: -top}
