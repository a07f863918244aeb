"""The corpus pipeline over small tables. All texts, insults and credentials in them are made up for the test."""

import random

import pytest
import sentencepiece

import corpus_pipeline
from panelforge.llm.pieces import read_model


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    item = prose(40)
    texts = {k: prose(60) for k in range(200)}
    texts |= {k: f"{prose(30)} you grumblewort {prose(30)}" for k in range(200, 300)}
    texts |= {300: f"{texts[0]} more", 301: texts[1], 302: f"{prose(20)} {item} {prose(20)}", 303: f"{prose(20)} password = hunter2hunter2", 304: None, 305: ""}
    path = str(tmp_path_factory.mktemp("corpus"))
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    write([(k, t, "en", "s", None) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(k, None, int(200 <= k < 300)) for k in range(50, 290)], "doc_id long, quality int, toxic int", "labels")
    write([(1, item)], "item_id long, text string", "benchmark")
    return path, texts


def test_stages_take_effect_and_a_stopped_run_goes_on(spark, folder, monkeypatch):
    path, texts = folder
    calls, stages = [], list(corpus_pipeline.STAGES)

    def counted(name, stage):
        def run(spark, docs, folder):
            calls.append(name)
            if name == "secret_scan" and calls.count(name) == 1:
                raise RuntimeError("stopped")
            return stage(spark, docs, folder)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s) for s in stages])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, path)
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, path).collect()}
    names = [name for name, _ in stages]
    assert calls == [*names[:4], *names[3:]]
    kept = set(rows)
    assert not kept & set(range(200, 300)) and 302 not in kept
    assert len(kept & {0, 300}) == len(kept & {1, 301}) == 1
    assert kept >= set(range(2, 200)) | {303, 304, 305}
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    assert rows[303]["ids"] == library.encode(texts[303].replace("password = hunter2hunter2", "[assign]"))
    assert rows[5]["ids"] == library.encode(texts[5]) and rows[5]["lossless"] and list(rows[304]["ids"]) == []
    corpus_pipeline.run(spark, path)
    assert calls[-5:] == names
