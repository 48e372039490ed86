"""The whole pipeline on a small corpus, made up for this test, with exact and near copies."""

import random

import corpus_pipeline
from stormgauge.llm.tables import read


def own_words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(r.randint(2, 9))) for _ in range(n)]


def test_one_document_of_each_group_is_packed(spark, tmp_path):
    rows, kept = [], set()
    for group in range(12):
        words = own_words(group, 150 + 10 * group)
        kept.add(len(rows))
        rows += [" ".join(words)] * (1 + group % 3)
        for change in range(group % 4):
            rows.append(" ".join([*words[:40 + change], "changed", *words[41 + change:], "more"]))
    rows += [" ".join(own_words(99, 30)), "", None]  # too short
    docs = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(rows)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    left = read(spark, str(tmp_path), "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == [c.split()[0] for c in schema.split(", ")]
    found = left.collect()
    assert {r.doc_id for r in found} == kept and len(found) == len(kept)
    assert all(r.text == rows[r.doc_id] for r in found)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept
