"""The stages of the corpus pipeline on small made-up documents with odd rows."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rnd = random.Random(11)
    words = ["".join(rnd.choices("aeinrstlo", k=rnd.randint(3, 9))) for _ in range(400)]
    prose = lambda n=60: " ".join(rnd.choices(words, k=n))
    clean = [prose() for _ in range(40)]
    toxic = [f"{prose(15)} you zlorbag {prose(15)}" for _ in range(40)]
    item = prose(40)
    texts = [*clean, *toxic, clean[0], clean[1] + " more", f"{prose(20)} {item} {prose(20)}", f"{clean[2][:60]} mail x.y@example.org", None, "", " \n"]
    rows = [(i, text, i) for i, text in enumerate(texts)] + [(3, clean[3], 3), (None, clean[4] + " " + prose(), None)]
    folder = str(tmp_path)
    for name, table, schema in (
            ("documents", rows, "doc_id bigint, text string, _key int"), ("benchmark", [(1, item), (2, None)], "item_id bigint, text string"),
            ("labels", [(i, int(i >= 40)) for i in range(80)], "doc_id bigint, toxic int")):
        spark.createDataFrame(table, schema).write.parquet(f"{folder}/{name}.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "text", "_key", "n_chars", "ids", "decoded", "n_tokens"]
    kept = {r.doc_id: r for r in found.collect()}
    assert sorted(kept, key=str) == sorted([*range(40), 83, 84, 85, 86, None], key=str)
    assert all(kept[i].text == texts[i] and kept[i]._key == i for i in range(40))
    assert kept[83].text.endswith("<EMAIL>") and all(r.decoded == (r.text or "") and r.n_tokens == len(r.ids) for r in kept.values())
