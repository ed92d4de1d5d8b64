"""The corpus operators against brute force, round trips and held-out rows, odd rows included."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from waterline.llm import (decontamination, html_text, huffman, jaccard_join, language, line_dedup, neighbours, packing,
                           queries, sharding, toxicity)
from waterline.session import fresh_folder

SCHEMA = "doc_id long, text string, size long, node string"
WORDS = [a + b for a in "ka lo mi nu re so ti".split() for b in "ban der fil gor hum".split()]


def words(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd texts, a repeated row and columns named like the operators' own."""
    base = words(1, 120)
    texts = [base, base, base.replace(" ", "  ", 1), base + " more", words(2, 80), words(3, 3), None, "", " \t\n", "a",
             words(4, 6000), words(5, 40) + "\n" + words(6, 12), words(7, 40) + "\n" + words(6, 12) + "x", "é ß\0\n"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, words(9, 30), None, None)], SCHEMA)


def tokenizer(name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_jaccard_classes_equal_brute_force(docs):
    def shingles(text):
        w = (text or "").lower().replace("\0", "?").split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {r.doc_id: shingles(r.text) for r in docs.where("doc_id is not null").collect()}
    want = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    got = jaccard_join.jaccard_classes(docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(got) == 15
    kept = jaccard_join.one_of_each_class(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (1, 2, 3)").count() == 0
    assert kept.where("doc_id is null").count() == 1


def test_repeated_rows_add_no_overlap(spark):
    words = [f"w{i}" for i in range(2004)]
    other = ["changed" + w if i % 40 == 20 else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(other))] * 2
    found = jaccard_join.jaccard_classes(spark.createDataFrame(rows, "doc_id long, text string"), words=5, percent=80)
    assert sorted(map(tuple, found.collect())) == [(1, 2000, 1)] * 2 + [(2, 2000, 2)] * 2


def test_lines_within_one_edit_are_removed(docs):
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect() if r.doc_id is not None}
    assert got[0].text == words(1, 120) and got[1].text == ""
    assert got[12].text == words(7, 40) and got[12].n_removed == 1
    assert got[6].text is None and got[6].n_lines == 0 and got[8].text == " \t\n" and got[9].text == "a"
    assert got[4].text == words(2, 80)


def test_edited_lines_share_a_key(spark):
    luck = random.Random(2)
    rows = []
    for _ in range(300):
        line = "".join(luck.choices("abc", k=luck.randint(6, 15)))
        other = list(line)
        for _ in range(2):
            at = luck.randrange(len(other))
            other[at:at + luck.randint(0, 1)] = luck.choice(["", "x"])
        rows.append((line, "".join(other)))
    key = lambda c: line_dedup.segment_keys(F.col(c), F.char_length(c), 2)
    df = spark.createDataFrame(rows, "a string, b string").where("length(b) > 2")
    assert df.where(~F.arrays_overlap(key("a"), key("b"))).count() == 0


def test_long_lines_may_differ_in_more_characters(spark):
    """Edits spread evenly leave the shortest runs in common."""
    rows, want = [], {}
    for n, size in enumerate((25, 45, 59, 62, 85, 139, 181, 187, 200, 420, 1500, 9000)):
        for too_many in (0, 1):
            line = words(100 + 2 * n + too_many, size)[:size].replace(" ", "_")
            edits, other = size // 20 + too_many, list(line)
            for i in range(1, edits + 1):
                at = i * size // (edits + 1)
                other[at] = "#" if n % 2 else other[at] + "#"
            want |= {len(rows): 0, len(rows) + 1: 1 - too_many}
            rows += [(len(rows), line), (len(rows) + 1, "".join(other))]
    cleaned = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in cleaned.collect()} == want


def test_shards_are_gapless_and_grow_into_the_new_one(docs):
    rows = sharding.shard_documents(docs, [1.0] * 3).collect()
    assert len(rows) == docs.count() and all(r.grown_shard in (r.shard, 3) for r in rows)
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r["size"] for r in rows if r.doc_id in (6, 7)} == {8}


def test_token_file_round_trip(spark, docs):
    path, plain = tokenizer("byte_bpe_50k.json")
    folder = fresh_folder(spark, "test-tokens")
    huffman.write_token_file(docs, folder, path)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in huffman.read_token_file(spark, folder).collect():
        assert row.ids == [*plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
    digest = sorted(huffman.token_file_digest(spark, folder).collect(), key=lambda r: r.start)
    assert [r.start for r in digest] == np.cumsum([0, *[r.n_tokens for r in digest]])[:-1].tolist()


def test_packing_places_every_token_once(docs):
    path, plain = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, 256).collect()
    by_sequence, total = {}, 0
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        total += r.length
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(by_sequence) <= total / 256 * 1.1 + 1
    ids = [*plain.encode(words(4, 6000), add_special_tokens=False).ids, 0]
    assert {r.piece: r.ids_crc32 for r in rows if r.doc_id == 10} == {
        i: crc(ids[i * 256:(i + 1) * 256]) for i in range(-(-len(ids) // 256))}


def test_benchmark_items_are_found_with_few_edits(spark, docs):
    item = words(11, 20)
    near = item.upper().replace(" ", ", ", 3).replace("A", "o", 1)
    rows = [(1, words(12, 50) + "\n" + near + ". " + words(13, 9), 1, "x"), (2, words(14, 90), 1, "x"), (3, None, 1, "x")]
    texts = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    (found,) = decontamination.benchmark_leaks(texts, items).collect()
    assert (found.doc_id, found.item_id) == (1, 7) and 0 < found.edits <= 2
    assert rows[0][1][found.start:found.end].startswith(near[:20])
    assert {r.doc_id for r in decontamination.without_leaks(texts, items).collect()} == {2, 3}


def test_page_text_leaves_out_furniture():
    body = "The report of the year is in and it was good for all of us, as the board said on the day."
    page = (f"<title>x</title><nav><a href=/>Home</a></nav><div class='cookie-notice'>{body}</div><article><h1>News</h1>"
            f"<p>{body} &amp;\n more<p>Short.</article><div id=comments><p>{body}</div><footer>&copy; us</footer>")
    assert html_text.main_text(page) == f"News\n\n{body} & more\n\nShort."
    assert html_text.main_text(None) == html_text.main_text("<script>x</script><!-- y") == ""


def test_neighbours_with_copies_and_odd_vectors(spark):
    x = np.random.default_rng(5).normal(size=(300, 8)).round(2)
    x[100:140] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 5).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    x = x.astype(np.float32).astype(float)
    hits = 0
    for q in range(0, 300, 20):
        order = np.lexsort((np.arange(300), -(x @ x[q]).round(9)))
        hits += len(set(order[order != q][:5]) & set(got[q].values()))
    assert set(got) == set(range(0, 300, 20)) and hits >= 0.9 * 75


def test_models_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    guessed = queries.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert guessed.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("double"))).first()[0]
    assert right > 0.93


def test_models_on_odd_texts(spark, docs):
    profiles = language.learn_profiles(docs.withColumn("lang", F.lit("aa")))
    rows = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, profiles).collect()}
    assert rows[6] == rows[7] == rows[8] == "und" and rows[4] == "aa"
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    assert toxicity.without_toxic(docs, model).count() == docs.count()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path, _ = tokenizer("word_bpe_49k.json")
    assert jaccard_join.jaccard_classes(none).count() == line_dedup.without_repeated_lines(none).count() == 0
    assert packing.pack_documents(none, path).count() == sharding.shard_documents(none, [1.0]).count() == 0
    folder = fresh_folder(spark, "test-empty")
    huffman.write_token_file(none, folder, path)
    assert huffman.token_file_digest(spark, folder).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
