"""Text operators against brute force or exact round trips, on small made-up tables with odd rows."""

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from followcast.llm import decontaminate, encode, huffman, neardup, neighbours, sharding
from followcast.llm.components import connected_components
from followcast.llm.encode import TextEncoder, encode_texts, tokenizer_file
from followcast.llm.neighbours import nearest_neighbours
from followcast.llm.packing import Bins, pack_documents
from followcast.llm.sharding import hilbert_index, read_shards, shard_documents, write_shards
from followcast.llm.substrings import remove_repeated_passages
from followcast.llm.words import text_slices

# Columns with the names of results, which operators must ignore.
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, found int, hash int"
ODD = [None, "", " \n ", "one", "é 中文 ß", "x" * 70_000, "a b " * 9_000]


def frame(spark, texts, first=0):
    rows = [(first + k, t, None, "s", "clash", 1, 2) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id here", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies and passages that several texts share."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 6))) for _ in range(300)]
    prose = lambda n: rnd.choices(words, k=n)
    shared, out = [prose(30) for _ in range(4)], []
    for k in range(60):
        text = prose(rnd.randint(5, 120))
        if k % 3 == 0:
            at = rnd.randint(0, len(text))
            text[at:at] = rnd.choice(shared)[rnd.randint(0, 9) : rnd.randint(12, 30)]
        out.append(text)
    base = prose(80)
    for k in range(40):
        near = list(base)
        for at in rnd.sample(range(80), k % 12):
            near[at] = rnd.choice(words)
        out.append(near)
    joined = [rnd.choice([" ", "\n", "  "]).join(x) for x in out]
    return ODD + joined + joined[:5]


def test_removes_passages_of_earlier_documents(spark, texts):
    owner, split = {}, [re.findall("[^\x20\x09-\x0d]+", t or "") for t in texts]
    for doc, words in enumerate(split):
        for k in range(len(words) - 12):
            owner.setdefault(tuple(words[k : k + 13]), doc)
    got = {r.doc_id: r for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert len(got) == len(texts) + 1 and got[None].text == "no id here"
    for doc, words in enumerate(split):
        gone = {j for k in range(len(words) - 12) if owner[tuple(words[k : k + 13])] < doc for j in range(k, k + 13)}
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), len(gone))
        assert (got[doc].text or "").split() == [w for k, w in enumerate(words) if k not in gone]
        assert got[doc].text == texts[doc] or gone


@pytest.mark.parametrize("part", [neardup.PART, 500])
def test_groups_near_duplicates(spark, texts, monkeypatch, part):
    monkeypatch.setattr(neardup, "PART", part)
    split = [(t or "").lower().split() for t in texts]
    sets = [set(zip(w, w[1:], strict=False)) or ({tuple(w)} if w else set()) for w in split]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in neardup.near_duplicate_groups(frame(spark, texts), shingle=2).collect()}
    assert got[None].component_id is None
    assert [got[k].component_id for k in range(len(sets))] == group
    assert [got[k].n_shingles for k in range(len(sets))] == [len(s) for s in sets]


@pytest.mark.parametrize("block", [decontaminate.BLOCK_WORDS, 40])
def test_finds_benchmark_passages(spark, texts, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
    pick = lambda k, a, b: " ".join(texts[k].split()[a:b])
    items = [("b", pick(20, 0, 14)), ("a", pick(21, 3, 15).upper()), ("a", pick(21, 3, 15)), ("short", "one"), (None, "ß"), ("none", None), ("empty", "")]
    table = spark.createDataFrame([(*x, 7) for x in items], "item_id string, text string, n_words int")
    find = lambda t: re.findall("[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    got = {r.doc_id: r for r in decontaminate.find_benchmark_passages(frame(spark, texts), table).collect()}
    for doc, text in enumerate(texts):
        words, hit, ids = find(text), set(), set()
        for item, passage in items:
            own = find(passage)
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    ids.add(item or "")
        spans = got[doc].spans
        assert {k for low, high in zip(spans[::2], spans[1::2], strict=True) for k in range(low, high)} == hit
        assert got[doc].item_ids == sorted(ids) and got[doc].n_words == len(words)


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encodes_as_the_tokenizer_does(name, special_as_text):
    encoder = TextEncoder(tokenizer_file(name), 1, *([True] if special_as_text else []))
    whole = Tokenizer.from_str(tokenizer_file(name))
    if special_as_text:
        whole.encode_special_tokens = True
    rnd = random.Random(2)
    letters = [*"aB1!' \n\t\r,", "\x1c", "\x85", "\xa0", "\u3000", "\u2019", "é", "中", "'s", "<|endoftext|>", "İ", "\u0338"]
    texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 14))) for _ in range(5000)] + ["ab " * 700_000]
    got = [ids for part in text_slices(pa.array(texts)) for ids in encoder.encode(part).to_pylist()]
    assert len(got) == len(texts)
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == [*whole.encode(text, add_special_tokens=False).ids, 1]


def test_encoder_goes_on_after_forgetting(monkeypatch):
    """Pieces that lose their place, or whose ids are dropped, are encoded again."""
    monkeypatch.setattr(encode, "PLACES", 3)
    monkeypatch.setattr(encode, "REMEMBERED", 50)
    name = tokenizer_file("byte_bpe_50k.json")
    encoder, whole = TextEncoder(name, end_id=1), Tokenizer.from_str(name)
    rnd = random.Random(4)
    for _ in range(30):
        text = " ".join("".join(rnd.choices("abc", k=2)) for _ in range(40))
        (part,) = text_slices(pa.array([text]))
        ids = np.frombuffer(encoder.encode(part)[0].as_py(), encoder.dtype).tolist()
        assert ids == [*whole.encode(text, add_special_tokens=False).ids, 1]


def test_token_files_and_packing_hold_every_id(spark, texts, tmp_path):
    tokens, dtype = encode_texts(frame(spark, texts), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    want = {r.doc_id: np.frombuffer(r.ids, dtype).tolist() for r in tokens.collect()}
    huffman.write_tokens(tokens, dtype, f"{tmp_path}/t")
    start = 0
    for r in sorted(huffman.read_tokens(spark, f"{tmp_path}/t").collect(), key=lambda r: r.start):
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id]
        start += len(want[r.doc_id])
    pieces = pack_documents(tokens, dtype, len(want)).collect()
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(ends.values()) <= 2048
    for doc, ids in want.items():
        own = sorted((r.start, r.ids) for r in pieces if r.doc_id == doc)
        assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == ids


@pytest.mark.parametrize("longest", [3, 4, 6])
def test_code_is_as_short_as_its_limit_allows(longest):
    counts = np.array([1, 1, 2, 3, 0, 5, 8, 13])
    lengths = huffman.code_lengths(counts, longest)
    codes = itertools.product(range(1, longest + 1), repeat=7)
    best = min(np.dot(counts[counts > 0], x) for x in codes if sum(2.0 ** -k for k in x) <= 1)
    assert lengths[4] == 0 and lengths.max() <= longest and np.dot(counts, lengths) == best
    assert huffman.code_lengths(np.array([0, 3])).tolist() == [0, 1] and not len(huffman.code_lengths(np.zeros(0)))


def test_first_fit_takes_the_first_bin_with_room():
    rnd, bins, free = random.Random(1), Bins(50, 100), [100] * 50
    for size in sorted((rnd.randint(1, 100) for _ in range(50)), reverse=True):
        first = next(k for k, room in enumerate(free) if room >= size)
        assert bins.put(size) == (first, free[first])
        free[first] -= size


def test_shards_follow_the_curve(spark, texts):
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    order = np.argsort(hilbert_index(cells, 3))
    assert set(np.abs(np.diff(cells[order], axis=0)).sum(axis=1)) == {1}
    rows = shard_documents(frame(spark, texts), shards=7).collect()
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    for r in rows:
        data = (texts[r.doc_id] or "").encode() if r.doc_id is not None else b"no id here"
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))


def test_shards_tell_sources_with_a_common_beginning_apart(spark):
    docs = [(k, "same", "en", f"https://example.org/source_{k % 8}") for k in range(800)]
    rows = shard_documents(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string"), shards=8).collect()
    assert all(len({r.doc_id % 8 for r in rows if r.shard == k}) == 1 for k in range(8))


def test_shards_take_any_extra_column(spark, texts):
    docs = frame(spark, texts)
    taken = ("Shard", "shard_", "slot", "_index", "_name", "_rows", "_begin", "_key", "_doc", "_metadata", "place")
    more = docs.select("*", *[F.lit(7).alias(x) for x in taken])
    assert set(shard_documents(more, shards=7).collect()) == set(shard_documents(docs, shards=7).collect())


@pytest.mark.parametrize("size", [sharding.FILE_BYTES, 5_000])
def test_shards_hold_whole_documents(spark, texts, tmp_path, monkeypatch, size):
    monkeypatch.setattr(sharding, "FILE_BYTES", size)
    docs = frame(spark, texts + ["repeated"] * 40).withColumn("doc_id", F.expr("if(text = 'repeated', 7, doc_id)"))
    write_shards(docs, f"{tmp_path}/s", shards=7)
    assert sorted(p.name for p in tmp_path.glob("s/shard=*")) == [f"shard={k}" for k in range(7)]
    rows = read_shards(spark, f"{tmp_path}/s", docs.schema).collect()
    assert Counter(tuple(r)[:-2] for r in rows) == Counter(map(tuple, docs.collect()))
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    # Copies lie side by side on the curve.
    ordered = [r.text for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    first = ordered.index("repeated")
    assert ordered[first : first + 40] == ["repeated"] * 40


def test_finds_nearest_vectors(spark):
    random_ = np.random.default_rng(3)
    values = random_.normal(size=(900, 6)).round(1).tolist()
    values[100:400] = [values[0]] * 300
    odd = [None, [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(values + odd)), "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5).collect()
    points = np.array(values)
    for query in range(0, 900, 50):
        apart = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((np.arange(900), apart)) if k != query][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best


@pytest.mark.parametrize("shard", [neighbours.SHARD, 300])
def test_repeated_rows_leave_room_for_other_neighbours(spark, monkeypatch, shard):
    monkeypatch.setattr(neighbours, "SHARD", shard)
    points = np.random.default_rng(6).normal(size=(600, 4)).round(1)
    points[50:90] = points[0]
    # Every row stands there three times, and some ids have a second vector.
    rows = [(k, p) for k, p in enumerate(points.tolist())] * 3 + [(k, points[k - 1].tolist()) for k in range(301, 600, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=10).collect()
    for query in range(0, 600, 50):
        apart = {}
        for k, p in rows:
            apart[k] = min(apart.get(k, np.inf), np.sqrt(((np.array(p) - points[query]) ** 2).sum()))
        best = sorted((x, k) for k, x in apart.items() if k != query)[:10]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [k for _, k in best]


def test_components(spark):
    rnd = random.Random(4)
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(110)] + [(k, k + 1) for k in range(300, 330)]
    group = {x: x for e in edges for x in e}
    for a, b in edges * 40:
        group[a] = group[b] = min(group[a], group[b])
    for a, b in edges[::-1] * 40:
        group[a] = group[b] = min(group[a], group[b])
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: g for x, g in group.items() if any(x in e and e[0] != e[1] for e in edges)}


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    tokens, dtype = encode_texts(none, tokenizer_file("byte_bpe_50k.json"), end_id=1)
    huffman.write_tokens(tokens, dtype, f"{tmp_path}/t")
    results = [remove_repeated_passages(none), neardup.near_duplicate_groups(none), shard_documents(none)]
    results += [decontaminate.find_benchmark_passages(none, items), nearest_neighbours(vectors, vectors)]
    results += [pack_documents(tokens, dtype, 0), huffman.read_tokens(spark, f"{tmp_path}/t")]
    assert [df.count() for df in results] == [0] * len(results)
