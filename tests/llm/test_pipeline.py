"""The whole corpus pipeline over small made-up documents: copies, odd rows and an empty table."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from poolscope.llm import jobs
from poolscope.llm.encoding import TextEncoder

SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, kept string"


def story(seed, lines=8):
    rng = random.Random(seed)
    return "\n".join(" ".join(f"{rng.choice(['walk', 'stone', 'river', 'green', 'paper', 'north'])}{rng.randint(0, 999)}"
                              for _ in range(14)) + "." for _ in range(lines))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    long = story(99, 3000)
    texts = {**{i: story(i) for i in range(10)}, 20: story(3), 21: story(3), 22: story(4).replace("a", "o", 1), 30: None, 31: "", 32: "two words", 40: long}
    rows = [(i, t, "en", len(t or ""), "s", "k") for i, t in texts.items()]
    rows += [rows[5], (None, story(50), None, None, None, None)]  # a repeated row, and one without an id
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(10)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path), texts


def test_one_of_each_group_of_copies_is_packed(spark, folder):
    path, texts = folder
    pieces = {}
    for r in corpus_pipeline.run(spark, path).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    # copies, empty texts and short ones are gone; everything else is there
    assert set(pieces) == {None, *range(10), 40}
    code = TextEncoder(jobs.tokenizer_file("byte_bpe_50k.json"), True)
    for doc, text in ((0, texts[0]), (40, texts[40])):
        ids = np.append(next(iter(code.encode([text]))), 0).astype("<u4")
        for r in pieces[doc]:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
        assert sum(r.length for r in pieces[doc]) == len(ids)


def test_every_stage_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder[0]).columns == docs.columns


def test_an_empty_corpus(spark, folder, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_line_dedup_drops_emptied_copies_only(spark):
    shared = "A line that two documents have in common."
    rows = [(1, story(1)), (2, story(1)), (3, f"{shared}\n{story(2)}"), (4, f"{story(3)}\n{shared}"), (5, ""), (6, None), (7, shared + "\nrest")]
    docs = spark.createDataFrame([(i, t, "en", 0, "s", "k") for i, t in rows], SCHEMA)
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_lines(spark, docs, "").collect()}
    assert set(found) == {1, 3, 4, 5, 6, 7} and found[7] == ("rest", 4) and found[4] == (story(3), len(story(3))) and found[3][0] == rows[2][1]
