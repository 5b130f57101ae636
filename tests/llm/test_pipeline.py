"""The stages one after the other: every decision takes effect, clean documents stay. All texts are made up."""

import os
import random

import corpus_pipeline
from corpus_rows import sentence

from spokeline.operators.stored import store


def test_stages_on_made_documents(spark, tmp_path):
    rng = random.Random(11)
    item = sentence(rng, 30)
    clean = [sentence(rng, 120) for _ in range(120)]
    insults = ["grubface", "mudbrain", "sloppot"]
    toxic = [" ".join(w + (f" {rng.choice(insults)}" if k % 9 == 0 else "") for k, w in enumerate(t.split())) for t in
             (sentence(rng, 80) for _ in range(40))]
    words = clean[1].split()
    last = [clean[0].replace(" ", "\n"), " ".join(words[:60] + ["changed"] + words[60:]), clean[2] + " " + item, None, ""]
    docs = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(clean + toxic + last)]
    root = str(tmp_path)
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{root}/documents.parquet"
    )
    labels = [(i, 1, int(i >= 120)) for i in range(0, 155)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")

    kept, df = [], spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        columns = df.columns
        df = store(stage(spark, df, root), "stage").rows
        if name != "packing":
            assert df.columns == columns
            kept.append({r.doc_id for r in df.collect()})
    everything = set(range(len(docs)))
    assert kept[0] == everything - set(range(120, 160))
    assert kept[1] == kept[0] - {160, 164}  # the empty text counts as equal to the missing one
    assert kept[2] == kept[1] - {161}
    assert kept[3] == kept[2] - {162}
    assert {r.doc_id for r in df.collect()} == kept[3]


def test_run_on_odd_tables(spark):
    out = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert out.count() > 0
