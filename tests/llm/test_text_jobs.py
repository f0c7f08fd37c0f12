"""The text operators over small made-up rows, against brute force, round trips and held-out accuracy."""

import os
import re
import time
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from poolscope.llm import attention, jobs, line_dedup, line_rules, rule_ensemble, scoring
from poolscope.llm.encoding import TextEncoder
from poolscope.llm.hilbert import hilbert_positions, hilbert_shards
from poolscope.llm.near_duplicates import near_duplicates
from poolscope.llm.packing import pack_documents, plan_patterns
from poolscope.llm.piece_transducer import PieceTransducer
from poolscope.llm.scoring import score_texts
from poolscope.llm.token_blocks import pack_blocks, read_token_table, unpack_blocks, write_token_table
from poolscope.llm.vector_scan import fit_index, nearest_vectors

# made-up texts with odd content: null, empty, blanks, ties, repeats, many scripts, one very long
LONG = " ".join(f"word{i * i % 9973}" for i in range(60_000))
ODD = [None, "", " ", "a  b", "x \n y\n\nz ", "don't 'll İs Ünï", "漢字 テスト 😀", "tab\tand\x0bmore", "12345 6.7", "same text here",
       "same text here", "q" * 3000, "<|endoftext|> hi", LONG]
SCHEMA = "doc_id long, text string, rank string, size long, n_lines string, kept string"


def odd_rows(spark):
    """The odd texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", None, "n", "k") for i, t in enumerate(ODD)], SCHEMA)


def empty_rows(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("name,spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_encoder_equals_the_tokenizer(name, spaces):
    code = TextEncoder(jobs.tokenizer_file(name), spaces)
    for text, ids in zip(ODD, code.encode(ODD), strict=True):
        assert ids.tolist() == code.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_blocks_round_trip():
    random = np.random.default_rng(0)
    for n in (0, 1, 255, 256, 257, 5000):
        values = random.integers(0, 50_000, n).astype(np.uint32)
        values[::37] = 2 ** 32 - 1
        data = pack_blocks(values)
        assert (unpack_blocks(data, n) == values).all()
        assert (unpack_blocks(data, n, 1, 2) == values[256:512]).all()


def test_token_table_round_trip(spark):
    path = jobs.tokenizer_file("word_bpe_49k.json")
    code, start = TextEncoder(path, False), 0
    rows = read_token_table(write_token_table(odd_rows(spark), path)).orderBy("doc_id").collect()
    for row, ids in zip(rows, code.encode(ODD), strict=True):
        ids = np.append(ids, 1).astype("<u4")
        assert tuple(row) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert read_token_table(write_token_table(empty_rows(spark), path)).count() == 0


def test_packing_places_every_token_once(spark):
    rows = pack_documents(odd_rows(spark), jobs.tokenizer_file("byte_bpe_50k.json"), 64).collect()
    used = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == used[row.sequence_id]
        used[row.sequence_id] += row.length
    assert max(used.values()) <= 64 and {r.doc_id for r in rows} == set(range(len(ODD)))
    assert len(used) <= -(-sum(used.values()) // 64) + 1
    assert pack_documents(empty_rows(spark), jobs.tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_patterns_use_each_length_as_often_as_given():
    random = np.random.default_rng(1)
    histogram = {int(n): int(c) for n, c in zip(random.integers(1, 100, 50), random.integers(1, 10 ** 9, 50), strict=True)}
    used = Counter()
    for lengths, repeats in plan_patterns(histogram, 100):
        assert sum(lengths) <= 100
        for n in lengths:
            used[n] += repeats
    assert used == histogram


def test_transducer_equals_the_library():
    from sentencepiece import SentencePieceProcessor
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    code, library = PieceTransducer(path), SentencePieceProcessor(model_file=path)
    for text in ODD:
        ids = code.encode(text)
        assert ids.tolist() == library.encode(text or "")
        assert code.decode(ids) == (text or "")


def test_merge_trees_tell_what_merging_does():
    code, random = PieceTransducer(jobs.tokenizer_file("piece_bpe_32k.model")), np.random.default_rng(10)
    plain = [p for p in code.pieces if "▁" not in p]
    checked = 0
    for a, b in random.choice(plain, (4000, 2)).tolist():
        assert (code.cost(a, b) == 0) == (code.merge(a + b) == [a, b])
        checked += code.cost(a, b) == 0
    assert 0 < checked < 4000


def test_line_dedup_matches_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    expected = con.execute(line_dedup.LINE_DEDUP_SQL).fetchall()
    assert sorted(map(tuple, jobs.line_dedup_report(spark, folder).collect())) == sorted(expected)


def test_line_dedup_of_odd_rows(spark):
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(odd_rows(spark)).collect()}
    assert (rows[9].text, rows[10].text, rows[10].n_dropped, rows[0].text, rows[0].n_lines) == ("same text here", "", 1, None, 1)
    assert rows[13].text == LONG and line_dedup.drop_repeated_lines(empty_rows(spark)).count() == 0


def test_line_rules_measure_whole_texts(spark):
    again = "one two three four five six seven eight nine ten"
    texts = [*ODD, f"{again}\n{again}\n{again}", "Home | About | News | Shop | Help\nA line of plain words stays here."]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in line_rules.apply_line_rules(data).collect():
        text, found = texts[row.doc_id] or "", words(texts[row.doc_id])
        runs = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        repeated = {i + k for i in range(len(found) - 7) if runs[tuple(found[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if words(x)]
        assert row[2:8] == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
                            len(lines) - len(set(lines)), len(repeated), len(found) < 20 or 100 * len(repeated) > 30 * len(found))
    assert line_rules.clean_text(texts[-1]) == ("A line of plain words stays here.", 1, 33)
    assert line_rules.apply_line_rules(empty_rows(spark)).count() == 0


def test_a_notice_fails_only_where_it_fills_the_line():
    article = ("The council said on Monday that readers who sign up for the library's evening course will learn how a "
               "privacy policy is written, why it matters to small shops, and what to ask before they agree to one.")
    assert line_rules.clean_text(article) == (article, 0, 0)
    for notice in ("All rights reserved.", "Sign up for our weekly newsletter and never miss a story.",
                   "Copyright 2020 Example Press. All rights reserved."):
        assert line_rules.failed_rule(notice) == "boilerplate"


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = jobs.quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97
    model = rule_ensemble.fit_quality(empty_rows(spark), labels)
    scores = [r.score for r in rule_ensemble.score_quality(odd_rows(spark), model).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_quality_judges_each_row_alone(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    words_only = rule_ensemble.RuleModel(-5.0, [((rule_ensemble.Test(0, True, 3.0),), 10.0)])
    monkeypatch.setattr(corpus_pipeline, "fit_quality", lambda *_: words_only)
    good, poor = " ".join(f"word{i}" for i in range(100)), "poor"
    rows = [(None, poor, "a"), (None, good, "b"), (1, poor, "c"), (1, good, "d")]
    data = spark.createDataFrame(rows, "doc_id long, text string, score string")
    kept = corpus_pipeline.reject_low_quality(spark, data, str(tmp_path))
    assert kept.columns == data.columns and sorted(r.score for r in kept.collect()) == ["b", "d"]


def test_near_duplicates_match_brute_force(spark):
    random = np.random.default_rng(2)
    texts = list(ODD)
    for _ in range(6):  # a text and its edited copies, which are like it but less like each other
        base = [f"w{x}" for x in random.integers(0, 5000, 120)]
        texts.append(" ".join(base))
        for _ in range(6):
            copy = list(base)
            for place in random.integers(0, 120, random.integers(0, 5)):
                copy[place] = f"n{random.integers(10 ** 6)}"
            texts.append(" ".join(copy).upper())
    sets = []
    for text in texts:
        found = words((text or "").lower())
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    data = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, signature string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(data).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert near_duplicates(empty_rows(spark)).count() == 0


@pytest.mark.parametrize("dimensions,bits", [(2, 3), (3, 2), (3, 4)])
def test_curve_visits_neighbouring_cells(dimensions, bits):
    cells = np.argsort(hilbert_positions(dimensions, bits))
    places = np.stack([cells >> (d * bits) & ((1 << bits) - 1) for d in range(dimensions)])
    assert (np.abs(np.diff(places)).sum(0) == 1).all()


def test_shards_differ_by_one_row(spark):
    data = odd_rows(spark).withColumn("shard", F.lit("old"))
    rows = hilbert_shards(data.select("doc_id", "rank", "size", "shard"), ["rank", "size"], ["doc_id"], 4).collect()
    slots = {}
    for row in rows:
        slots.setdefault(row.shard, set()).add(row.slot)
    assert sorted(map(len, slots.values())) == [3, 3, 4, 4] and all(s == set(range(len(s))) for s in slots.values())
    assert hilbert_shards(empty_rows(spark).select("doc_id", "rank"), ["rank"], ["doc_id"]).count() == 0


def test_nearest_vectors_recall(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(1500, 24)).astype(np.float32)
    x[100:400] = x[7]  # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [1.0]), (None, [1.0] * 24), (2004, [None] * 24)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors(vectors.where("vec_id % 100 = 0 or vec_id = 7"), vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got[7] == list(range(100, 110)) and set(got) == {7, *range(0, 1500, 100)}
    hits = 0
    for q, found in got.items():
        far = ((x.astype(float) - x[q]) ** 2).sum(1)
        far[q] = np.inf
        hits += len(set(found) & set(np.lexsort((np.arange(1500), far))[:10].tolist()))
    assert hits >= 9 * len(got)
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_rows_take_one_place(spark):
    random = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(random.normal(size=(300, 16)))]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    more = spark.createDataFrame(rows * 2 + rows[5:6] * 20, once.schema)
    index, asked = fit_index(once), once.where("vec_id % 50 = 0")
    found = [sorted(nearest_vectors(asked, x, index=index).collect()) for x in (once, more)]
    assert len(found[0]) == 60 and found[0] == found[1]


def test_attention_gradient():
    random, weights = np.random.default_rng(0), {n: a.astype(float) for n, a in attention.new_weights(128).items()}
    ids, before, targets = random.integers(0, 128, (3, 3, 10))
    for name, slope in attention.gradient(weights, ids, before, targets).items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for step in (1e-5, -2e-5):
            weights[name][place] += step
            losses.append(-attention.log_probabilities(weights, ids, before, targets)[0].mean())
        weights[name][place] += 1e-5
        assert slope[place] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-3)


def test_only_counted_targets_train():
    random, weights = np.random.default_rng(0), attention.new_weights(128)
    ids, before, targets = random.integers(0, 128, (3, 3, 10))
    counts = np.arange(10) < np.array([[10], [4], [1]])
    slopes = [attention.gradient(weights, ids, before, np.where(counts, targets, filler), counts) for filler in (5, 99)]
    assert all((slopes[0][n] == slopes[1][n]).all() for n in weights)


def test_only_counted_targets_are_scored():
    random, weights = np.random.default_rng(0), attention.new_weights(256)
    ids, before, targets = random.integers(0, 256, (3, 5, 10))
    counts = random.random((5, 10)) < 0.6
    for scale in (1, 300):  # with weights this large, exponentials leave the range of 32-bit floats
        weights["group"] = weights["group"] * np.float32(scale)
        every, some = (attention.log_probabilities(weights, ids, before, targets, 4, c) for c in (True, counts))
        for all_of, counted in zip(every, some, strict=True):
            assert np.isfinite(all_of).all() and not counted[~counts].any()
            assert counted[counts] == pytest.approx(all_of[counts], rel=1e-4, abs=1e-4)


def test_training_takes_adam_steps():
    """Against the plain formula in double precision."""
    random, weights = np.random.default_rng(0), {n: a.astype(float) for n, a in attention.new_weights(128).items()}
    batches = [tuple(random.integers(0, 128, (3, 3, 10))) for _ in range(12)]
    found, m, s = attention.train(weights, batches, 0.01), dict.fromkeys(weights, 0), dict.fromkeys(weights, 0)
    for t, batch in enumerate(batches, 1):
        for n, g in attention.gradient(weights, *batch).items():
            m[n], s[n] = 0.9 * m[n] + 0.1 * g, 0.99 * s[n] + 0.01 * g * g
            step = m[n] / (1 - 0.9 ** t) / (np.sqrt(s[n]) + 1e-8) * np.sqrt(1 - 0.99 ** t)
            weights[n] = weights[n] - 0.01 * min(1, t / 10) * step
    assert all(found[n] == pytest.approx(weights[n], abs=1e-6) for n in weights)


def test_windows_score_each_id_once():
    for n in (1, 8, 63, 64, 65, 500):
        _, _, targets, counted = attention.windows(np.arange(n), 999)
        assert targets[counted].tolist() == list(range(n))


def test_scores_and_baseline(spark):
    path = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    data, training = odd_rows(spark).where("doc_id <> 13"), F.col("doc_id") % 2 == 0
    rows = score_texts(data, training, path).collect()
    tokens = {i: [*words((t or "").encode().lower().decode()), None] for i, t in enumerate(ODD[:13])}
    counts = Counter(w for i, t in tokens.items() if i % 2 == 0 for w in t)
    total = sum(counts.values())
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 2 == 1, len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and np.isfinite(r.score) and r.score < 0
    assert len(rows) == 13 and score_texts(empty_rows(spark), training, path).count() == 0


def test_next_word_probabilities_sum_to_one():
    """Over all words of up to three ids; longer ones hold what is missing to one."""
    path = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    groups, random = scoring.speller(path)[1], np.random.default_rng(9)
    weights = {n: a + random.normal(size=a.shape).astype(np.float32) * 0.3 for n, a in attention.new_weights(4 * 64).items()}
    first, more = np.arange(2 * 64), np.arange(2 * 64, 4 * 64)  # a tiny vocabulary: two groups begin words, two go on
    assert groups < scoring.IDS // 64

    def chances(stream):
        """Log chances of every next id after ``stream``, and of a word beginning there."""
        ids, before = (np.tile(np.array(x)[None], (256, 1)) for x in (stream, [0, *stream[:-1]]))
        targets = np.tile(np.array([*stream[1:], 0])[None], (256, 1))
        targets[:, -1] = np.arange(256)
        own, begins = attention.log_probabilities(weights, ids, before, targets, 2)
        return own[:, -1], begins[0, -1]

    own, begins = chances([0, 5])
    assert np.exp(own).sum() == pytest.approx(1, rel=1e-4) and np.exp(own[first]).sum() == pytest.approx(np.exp(begins), rel=1e-4)
    for a in (3, 77):  # after a first id the word ends, or goes on and then ends or goes on
        after, ends = chances([0, 5, a])
        total = np.exp(ends)
        for b in more:
            then, ends = chances([0, 5, a, b])
            total += np.exp(after[b]) * (np.exp(ends) + np.exp(then[more]).sum())
        assert total == pytest.approx(1, rel=1e-4)


def test_a_text_scores_as_its_ids_do(monkeypatch):
    path = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    weights, texts = attention.new_weights(scoring.IDS), pa.array(["one two", "", "three of a kind"])
    at = 0
    tokens = scoring._spelled(texts, path, weights)
    for stream, sizes in scoring.streams(texts, path):
        own, begins = attention.log_probabilities(weights, *attention.windows(stream, scoring.END)[:3], scoring.speller(path)[1])
        # a text always begins with a word or its end, so that chance is given
        assert tokens[at:at + len(sizes)].sum() == pytest.approx(own[0, :len(stream)].sum() - begins[0, 0], rel=1e-4)
        assert (tokens[at:at + len(sizes)] < 0).all()
        at += len(sizes)


def test_every_id_trains_once(spark):
    path, end = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"), scoring.END
    trained = Counter()
    for row in scoring.training_windows(odd_rows(spark), path).collect():
        _, _, targets, counts = scoring.unpacked(row.ids, row.counts)
        trained.update(targets[counts].tolist())
    texts = Counter()
    for stream, _ in scoring.streams(pa.array(ODD), path):
        texts.update(stream.tolist())
    assert trained == texts and trained[end] == len(ODD)


def test_training_averages_all_parts_and_leaves_no_files(spark, monkeypatch):
    """Many parts share a task; the model is still the mean over parts, each trained on its own."""
    path = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    for name, value in (("ROUNDS", 2), ("STEPS", 2), ("BATCH", 4)):
        monkeypatch.setattr(scoring, name, value)
    data = spark.createDataFrame([(" ".join(f"word{i * k % 9973}" for k in range(99)),) for i in range(200)], "text string").coalesce(1)
    windows = scoring.training_windows(data, path)
    rows = windows.withColumn("place", F.expr(f"pmod(xxhash64(batch), {windows.count() // 4 * 2})")).orderBy("batch").collect()
    expected = attention.new_weights(scoring.IDS)
    for turn in range(2):
        parts = {}
        for row in rows:
            if row.place % 2 == turn:
                parts.setdefault(row.place, []).append(scoring.unpacked(row.ids, row.counts))
        learned = [attention.train(expected, part, 0.01 * 0.5 ** turn) for part in parts.values()]
        expected = {n: np.mean([w[n] for w in learned], 0) for n in expected}
    assert len(learned) > 3 * spark.sparkContext.defaultParallelism

    folders = [spark.conf.get("spark.checkpoint.dir"),
               *spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()]

    def kept():
        files = [os.path.join(at, f) for folder in folders for at, _, own in os.walk(folder) for f in own]
        return {f for f in files if "training-windows" in f or os.path.basename(f).startswith("shuffle_")}

    before = kept()
    found = scoring.fit_attention(data, path)
    assert all(found[n] == pytest.approx(expected[n], rel=1e-3, abs=1e-4) for n in expected)
    for _ in range(50):  # executors remove files in the background
        if kept() <= before:
            break
        time.sleep(0.1)
    assert kept() <= before


def test_rare_words_count_like_common_ones(spark, monkeypatch):
    path = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    data, training = odd_rows(spark).where("doc_id <> 13"), F.col("doc_id") % 2 == 0
    weights = attention.new_weights(scoring.IDS)
    monkeypatch.setattr(scoring, "fit_attention", lambda *_: weights)
    found = []
    for common in (scoring.COMMON, 0):  # with 0, no word is common
        monkeypatch.setattr(scoring, "COMMON", common)
        found.append({r.doc_id: (r.n_known, r.base_score, r.score) for r in score_texts(data, training, path).collect()})
    assert all(found[1][i] == pytest.approx(row) for i, row in found[0].items())
