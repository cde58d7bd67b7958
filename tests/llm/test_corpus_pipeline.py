"""The stages on a small corpus made up for the test."""

import random
import zlib

import corpus_pipeline
from orderlens.llm.packing import sequences
from orderlens.llm.workspace import DOCUMENT_COLUMNS


def test_stages(spark, documents, scratch):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("aeioustrn") for _ in range(rng.randrange(2, 9)))
    clean = lambda n=80: " ".join(word() for _ in range(n))
    passage = clean(60)
    texts = [clean() for _ in range(200)]
    texts[10:30] = [t + "\nRead more on our other pages" for t in texts[10:30]]
    texts[40] = texts[41] = texts[42]
    texts[43] = texts[42] + " end"
    texts[50], texts[51] = clean() + " " + passage + " " + clean(), clean() + " " + passage + " " + clean()
    junk = [" ".join(word() + "###" for _ in range(50)) for _ in range(100)]
    rows = [(i, t, "en", f"site{i % 13}", len(t)) for i, t in enumerate(texts + junk)] + [(None, clean(), None, None, None), (999, None, None, None, None)]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == DOCUMENT_COLUMNS
        kept.append({r.doc_id: r.text for r in docs.collect()})
    rules, lines, near, repeats = kept
    assert set(rules) == {*range(200), None}
    assert set(lines) == set(rules) and sum("Read more" in t for t in lines.values()) == 1
    assert set(lines) - set(near) == {41, 42, 43}
    assert passage in repeats[50] and passage not in repeats[51] and set(repeats) == set(near)
    packed = corpus_pipeline.run(spark, scratch)
    rows = packed.collect()
    assert {r.doc_id for r in rows} == set(near)
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
    assert sum(len(r.ids) for r in sequences(packed).collect()) == 4 * sum(r.length for r in rows)
