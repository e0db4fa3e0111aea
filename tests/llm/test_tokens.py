"""Token counts, token files, packing, mixing and the language model."""

from __future__ import annotations

import time
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import rows
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import id_codec, language_model, packing, token_files, topics
from cohortlens.llm.language_model import probabilities, score_texts
from cohortlens.llm.mixing import leaf_budgets, mix_sources
from cohortlens.llm.packing import Bm25, pack
from cohortlens.llm.token_counts import token_counts
from cohortlens.llm.tokenizing import Encoder, tokenizer_json

ODD = ["", None, " ", "\n", " a  b \n\n c\t d\n", "a\0b c", "it's 12 o'clock\r\nYes", "<|endoftext|> a<|endoftext|>b", "a  ́b c", "Σ İ ß\x1c!"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cut_texts_have_the_ids_of_whole_ones(name):
    definition = tokenizer_json(name)
    library, texts = Tokenizer.from_str(definition), ODD + [t for _, t in rows.invented()]
    ids, counts = Encoder(definition).encode(texts)
    found = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_stay_right_when_rare_pieces_are_forgotten():
    definition = tokenizer_json("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_str(definition), Encoder(definition, kept=50)
    encoder.encode(["often " * 9 + "once"])
    for i in range(40):
        text = f"often  seen, x{i} y{i}\n\nz{i} often"
        assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(encoder) < 60 and "often" in encoder
    assert "once" not in encoder


def test_token_counts(spark):
    definition = tokenizer_json("byte_bpe_50k.json")
    library, docs = Tokenizer.from_str(definition), rows.invented() + list(enumerate(ODD, 1000))
    found = {r.doc_id: tuple(r)[1:] for r in token_counts(rows.documents(spark, docs), definition, limit=20).collect()}
    for i, text in docs:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), n, n > 20), i


def test_blocks_of_ids_that_all_differ():
    ids = np.random.default_rng(2).permutation(50_000).astype(np.uint32)
    assert (id_codec.restore(*id_codec.compress(ids)) == ids).all()
    ids = np.tile(np.arange(id_codec.BLOCK, dtype=np.uint32), id_codec.LANES)
    distinct, blocks = id_codec.compress(ids)
    assert (id_codec.restore(distinct, blocks[:3]) == ids[: 3 * id_codec.BLOCK]).all()


@pytest.mark.parametrize("n", [0, 1, 511, 513, 40_000])
def test_codec_round_trip(n):
    random = np.random.default_rng(n)
    for ids in (random.integers(0, 50_000, n), np.zeros(n, int), np.minimum(random.geometric(0.01, n), 999)):
        distinct, blocks = id_codec.compress(ids.astype(np.uint32))
        assert (id_codec.restore(distinct, blocks) == ids).all()
    assert not n > 1000 or sum(map(len, blocks)) < 1.6 * n


def test_each_block_is_read_and_checked_alone():
    ids = np.minimum(np.random.default_rng(1).geometric(0.001, 300_100), 9_999).astype(np.uint32)
    (distinct, blocks), size = id_codec.compress(ids), id_codec.block_size(len(ids))
    assert len(blocks) == -(-len(ids) // size)
    for k in (0, 7, len(blocks) - 1):
        assert (id_codec.restore(distinct, blocks[k : k + 1]) == ids[k * size : (k + 1) * size]).all()
    # One byte is changed for the test.
    blocks[3] = blocks[3][:200] + bytes([blocks[3][200] ^ 16]) + blocks[3][201:]
    with pytest.raises(ValueError, match=r"\[3\]"):
        id_codec.restore(distinct, blocks[:9])


@pytest.mark.parametrize("group", [token_files.GROUP_IDS, 3_000])
def test_token_files_give_back_all_ids(spark, tmp_path, monkeypatch, group):
    monkeypatch.setattr(token_files, "GROUP_IDS", group)
    definition, docs = tokenizer_json("word_bpe_49k.json"), rows.invented(40)
    token_files.write_token_files(rows.documents(spark, docs), str(tmp_path / "ids"), definition, end_id=1)
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    library, start = Tokenizer.from_str(definition), 0
    for i, text in sorted(docs):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert found[i] == (start, ids), i
        start += len(ids)


def test_packing_uses_every_id_once_without_padding(spark):
    definition, docs = tokenizer_json("byte_bpe_50k.json"), rows.invented()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(rows.documents(spark, docs), definition, end_id=0, window=256).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    library = Tokenizer.from_str(definition)
    for i, text in docs:
        ids, found = [*library.encode(text or "", add_special_tokens=False).ids, 0], []
        for start, part in sorted(pieces[i]):
            assert start == len(found)
            found += part
        assert found == ids, i
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_packing_brings_related_documents_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_CHARS", 20_000)
    random = np.random.default_rng(3)
    # Made-up topics, each with a name and words of its own; their documents are far apart in the table.
    docs = [(i, " ".join([f"topic{i % 40}"] * 9 + [f"t{i % 40}w{k}" for k in random.integers(0, 12, 30)] + [f"c{k}" for k in random.integers(0, 50, 60)])) for i in range(1200)]
    at = defaultdict(list)
    for r in pack(rows.documents(spark, docs), tokenizer_json("byte_bpe_50k.json"), window=1024, with_ids=False).collect():
        at[r.sequence_id].append((r.offset, r.doc_id))
    neighbours = [(a % 40, b % 40) for s in at.values() for (_, a), (_, b) in zip(sorted(s), sorted(s)[1:], strict=False)]
    assert sum(a == b for a, b in neighbours) > 0.9 * len(neighbours)


def test_topics_do_not_depend_on_how_many_words_a_table_has(spark, monkeypatch):
    # Made-up texts of words that differ in how many documents hold them.
    texts = spark.createDataFrame([(i, " ".join(f"w{i % k}of{k}" for k in range(2, 30))) for i in range(300)], "doc_id long, text string")
    whole = topics.gathered(texts, 1 << 20).collect()
    monkeypatch.setattr(topics, "TABLE_WORDS", 100)
    tables = list(topics._tables(texts))
    assert len(tables) > 3 and sum(len(words) for words, _ in tables) == sum(range(2, 30))
    assert topics.gathered(texts, 1 << 20).collect() == whole


def test_documents_of_a_part_carry_the_word_counts_of_the_corpus(spark):
    # Made-up texts: all of the first part hold "ledger", which is rare elsewhere.
    docs = [(i, f"ledger common a{i}" if i < 10 else f"common b{i % 7} b{i % 7} b{i % 7}") for i in range(400)]
    for r in topics.gathered(spark.createDataFrame(docs, "doc_id long, text string"), 1000).where("doc_id < 10").collect():
        found = sorted(np.frombuffer(r.rarity, np.float16).tolist())
        assert found == pytest.approx([0, np.log(401 / 400.5), np.log(401 / 10.5)], abs=0.01)
        assert r.mean_words == pytest.approx((3 * 10 + 4 * 390) / 400)


def test_large_groups_of_a_shard_are_linked():
    texts = [("the same notice in every copy", f"other{i // 2} text{i // 2}")[i % 3 > 0] for i in range(60)]
    scores = Bm25(pa.array(texts)).scores(0)
    assert all((scores[i] > 0) == (i % 3 == 0) for i in range(60))


def test_budgets_pass_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "p", 10), ("a", "q", 90), ("b", "p", 300), ("c", "p", 50)], "u string, v string, tokens long")
    found = {(r.u, r.v): r.budget for r in leaf_budgets(leaves, ["u", "v"], {("c",): 0.0, ("b",): 2.0}, share=0.5, max_epochs=1).collect()}
    assert found == pytest.approx({("a", "p"): 10, ("a", "q"): 65, ("b", "p"): 150, ("c", "p"): 0})


def test_mixture_keeps_to_its_budgets(spark):
    docs = rows.invented(400, 3)
    found = mix_sources(rows.documents(spark, docs), [F.col("lang"), F.col("source")], share=0.5, max_epochs=3).collect()
    assert sorted(r.doc_id for r in found) == [i for i, _ in docs]
    total, used = sum(r.n_tokens for r in found), sum(r.n_tokens * r.epochs for r in found)
    assert used <= 0.5 * total and max(r.epochs for r in found) <= 3


def split(tokens: dict[tuple, int], given: float, epochs: int) -> dict[tuple, float]:
    """Budgets of leaves with equal weights: those that can't use their part leave it to the others."""
    if () in tokens:
        return {(): given}
    below: dict = defaultdict(dict)
    for path, n in tokens.items():
        below[path[0]][path[1:]] = n
    part, full = {}, set()
    while len(full) < len(below):
        level = (given - sum(part[k] for k in full)) / (len(below) - len(full))
        more = {k for k in below if k not in full and epochs * sum(below[k].values()) <= level}
        part |= {k: epochs * sum(below[k].values()) for k in more} or {k: level for k in below if k not in full}
        full |= more or set(below)
    return {(k, *path): budget for k in below for path, budget in split(below[k], part[k], epochs).items()}


@pytest.mark.parametrize(("share", "least"), [(0.5, 0), (1.5, 1)])
def test_mixture_takes_the_documents_that_the_budgets_hold(spark, share, least):
    docs = rows.invented(300, 3)
    table = rows.documents(spark, docs)
    found = {r.doc_id: r for r in mix_sources(table, [F.col("lang"), F.col("source")], share=share, max_epochs=3, least_epochs=least).collect()}
    leaf = {i: (r.level_1, r.level_2) for i, r in found.items()}
    words = {i: len(rows.words_of(t)) + 1 for i, t in docs}
    tokens: Counter = Counter()
    for i, n in words.items():
        tokens[leaf[i]] += n
    budgets = split(tokens, min(share, 3) * sum(tokens.values()), 3)
    for path, budget in budgets.items():
        whole, rest = divmod(max(budget + 1e-6, least * tokens[path]), tokens[path])
        own = spark.createDataFrame([(i,) for i in leaf if leaf[i] == path], "id long")
        order = [r.id for r in own.orderBy(F.xxhash64(F.lit(0), F.lit(int(whole)).cast("long"), "id")).collect()]
        used = 0
        for i in order:
            used += words[i]
            assert found[i].epochs == whole + (used <= rest), (path, i)


def test_many_short_documents_pack_in_little_time(spark):
    docs = [(i, ("", "a note", f"no {i % 977}")[i % 3]) for i in range(150_000)]
    began = time.monotonic()
    found = pack(rows.documents(spark, docs), tokenizer_json("byte_bpe_50k.json"), with_ids=False).agg(F.sum("length"), F.count_distinct("doc_id")).first()
    assert found[1] == len(docs) and time.monotonic() - began < 90


def test_language_model_scores(spark):
    docs = rows.invented(300)
    held = {i: i % 5 == 0 for i, _ in docs}
    tokens = {i: [*rows.words_of(rows.lowered(t)), None] for i, t in docs}
    counts = Counter(w for i in tokens if not held[i] for w in tokens[i])
    total = sum(counts.values())
    found = {r.doc_id: r for r in score_texts(rows.documents(spark, docs), F.col("doc_id") % 5 != 0).collect()}
    for i, words in tokens.items():
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score <= r.known_score + 1e-9 <= 1e-9
    unseen = [r for r in found.values() if r.held_out]
    # The counts say nothing of an unseen word's letters, so there its bytes are equally likely.
    letters = sum(len(w.encode()) + 1 for r in unseen for w in tokens[r.doc_id] if w and not counts[w])
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) - letters * log10(256)


def test_scores_do_not_depend_on_chunks(spark, monkeypatch):
    docs = rows.documents(spark, [*rows.invented(200), (None, "no id"), (5, "an id twice"), (5, "an id twice")])
    found = []
    for size in (language_model.CHUNK_BYTES, 20_000):
        monkeypatch.setattr(language_model, "CHUNK_BYTES", size)
        found.append(sorted((r.doc_id or -1, r.n_tokens, round(r.score, 6), round(r.base_score, 6)) for r in score_texts(docs, F.col("doc_id") % 5 != 0).collect()))
    assert len(found[0]) == docs.count() and found[0] == found[1]


def test_unseen_words_are_scored_by_their_letters(spark):
    docs = [(i, "the cat sat on the mat and the dog ran to the door " * 3) for i in range(20)]
    # Made-up words that no other text has, some spelled like known ones.
    docs += [(100, "the cat sat on the mat"), (101, "that cand dorn matt sand thed"), (102, "xq7 zzkw qjx vvpq jjwx kqz9")]
    found = {r.doc_id: r for r in score_texts(rows.documents(spark, docs), F.col("doc_id") < 100).collect()}
    assert found[101].n_known == found[102].n_known == 1
    assert found[100].score > found[101].score > found[102].score


def test_probabilities_of_all_bytes_sum_to_one():
    random = np.random.default_rng(0)
    keys = np.array([a << 32 | b << 24 | 7 << 16 | 9 << 8 | w for a in range(3) for b in range(4) for w in range(256)])
    times = (random.random(len(keys)) < 0.1) * random.integers(0, 5000, len(keys))
    assert np.add.reduceat(probabilities(keys, times, 1), np.arange(0, len(keys), 256)) == pytest.approx(1)


def test_empty_tables(spark, tmp_path):
    none = rows.documents(spark, rows.invented(1)).where(F.lit(False))
    definition = tokenizer_json("byte_bpe_50k.json")
    token_files.write_token_files(none, str(tmp_path / "ids"), definition, end_id=1)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
    for result in (pack(none, definition), token_counts(none, definition), mix_sources(none, [F.col("lang")]), score_texts(none, F.lit(True))):
        assert result.count() == 0
