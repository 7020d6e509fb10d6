"""Token counts, tokenizer alignment and the filter audit against brute force, on small made-up tables."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from followcast.llm import token_alignment, token_counts
from followcast.llm.encode import tokenizer_file
from followcast.llm.filter_audit import document_filter_audit, lattice_edges

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, digest int, row int, part int, fails int"
ODD = [None, "", " ", " \n ", "one", "é 中文 ß", "x" * 70_000, "a b " * 9_000, "▁a", "  two  spaces ", "<|endoftext|> <s>", "🙂á\t-"]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1, 2, 3, 4) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Invented prose, with copies."""
    rnd = random.Random(8)
    letters = ["e", "t", "ab", "ing", "the", " ", " ", ". ", "7", "Ü", "\n", "中"]
    out = ODD + ["".join(rnd.choices(letters, k=rnd.randint(1, 60))) for _ in range(150)]
    return out + out[:20]


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_each_content_once(spark, texts, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        size = lambda t, model=Tokenizer.from_file(path): len(model.encode(t, add_special_tokens=False).ids)
    else:
        size = lambda t, model=SentencePieceProcessor(model_file=path): len(model.encode(t))
    docs = frame(spark, [*enumerate_rows(texts), (None, "no id", None, None), (3, "same id", None, None)])
    stored = lambda: sum(spark.read.parquet(str(p)).count() for p in tmp_path.glob("*") if not p.name.startswith("missing"))
    for half in (docs.where("doc_id % 2 = 0"), docs, docs):
        got = token_counts.count_tokens(half, path, str(tmp_path)).collect()
        want = half.select("doc_id", "text").collect()
        expected = Counter((r.doc_id, len((r.text or "").encode()), size(r.text or "")) for r in want)
        assert Counter(map(tuple, got)) == expected
    assert stored() == len({t or "" for t in texts} | {"no id", "same id"})
    assert token_counts.count_tokens(docs.limit(0), path, str(tmp_path)).count() == 0


def enumerate_rows(texts):
    return [(k, t, None, "s") for k, t in enumerate(texts)]


def test_counts_may_treat_contents_as_equal(spark, tmp_path):
    docs = frame(spark, enumerate_rows(["One Two", "one two", "ONE TWO"]))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = token_counts.count_tokens(docs, path, str(tmp_path), normalised=F.lower).collect()
    assert {(r.n_bytes, r.n_tokens) for r in got} == {(7, 2)}
    (table,) = (p for p in tmp_path.glob("*") if not p.name.startswith("missing"))
    assert spark.read.parquet(str(table)).count() == 1


def _aligned(text, first, second):
    """Groups of (A ids, B ids) of one text, found by comparing all prefixes."""
    spaced = (" " + (text or "")).encode()
    a = first.encode(spaced.decode(), add_special_tokens=False)
    b = second.encode(text or "")
    bytes_b = [bytes.fromhex(p[3:5]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]
    if not text or b"".join(bytes_b) != spaced:
        return []
    # A byte-level token has one letter per byte.
    ends_a = list(itertools.accumulate(len(t) for t in a.tokens))
    ends_b = list(itertools.accumulate(map(len, bytes_b)))
    groups, low = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append(([k for k, e in zip(a.ids, ends_a) if low < e <= end], [k for k, e in zip(b, ends_b) if low < e <= end]))
        low = end
    return groups


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 7])
def test_aligns_tokenizers(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    first = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=model_path())
    texts = [t for t in texts if len(t or "") < 10_000] + ["a b " * 900, "x" * 2_000]
    groups = [_aligned(t, first, second) for t in texts]
    links = [Counter(p for a, b in doc for p in itertools.product(a, b)) for doc in groups]
    counts = Counter(p for doc in links for p in doc)
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    definition, model = tokenizer_file("byte_bpe_50k.json"), open(model_path(), "rb").read()
    got = {r.doc_id: r for r in token_alignment.align_tokenizers(frame(spark, enumerate_rows(texts)), definition, model).collect()}
    assert len(got) == len(texts)
    for k, (doc, pairs) in enumerate(zip(groups, links, strict=True)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in doc)
        want = (
            k, sum(len(a) for a, _ in doc), sum(len(b) for _, b in doc), len(doc), sum(pairs.values()),
            sum(n for p, n in pairs.items() if counts[p] == highest[p[0]]),
            sum(n * counts[p] for p, n in pairs.items()), hashlib.sha256(text.encode()).hexdigest() if doc else "",
        )
        assert tuple(got[k]) == want
    assert token_alignment.align_tokenizers(frame(spark, enumerate_rows(["", None])), definition, model).count() == 2
    assert token_alignment.align_tokenizers(frame(spark, enumerate_rows(texts)).limit(0), definition, model).count() == 0


def test_lattice_counts_every_order_once():
    for filters in range(1, 6):
        edges = lattice_edges(filters)
        through = Counter()
        for order in itertools.permutations(range(filters)):
            before = 0
            for k in order:
                through[before, 1 << k] += 1
                before |= 1 << k
        assert {(e.before, e.filter): e.orders for e in edges} == through


def test_audits_every_order_of_the_filters(spark, tmp_path):
    rnd = random.Random(3)
    words = ["alpha", "beta", "Gamma", "DELTA", "e", "$5", "zeta", "eta theta"]
    bodies = [" ".join(rnd.choices(words[: rnd.randint(2, 8)], k=rnd.choice([0, 1, 49, 50, 51]))) for _ in range(60)]
    bodies += [" ".join(f"w{k}" for k in range(60)), None, "", "", "\n"]
    rows = [(k, rnd.choice(bodies), None, rnd.choice(["a", "b", "", None])) for k in range(300)] + [(None, None, None, "a"), (None, "", None, "a")]
    rows += rows[:5]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, rnd.choice([0, 1, None]), rnd.choice([0, 1])) for k in range(0, 300, 2)]
    # Some documents are labelled twice.
    labels += [(0, 1, 1), (2, None, None), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    first = {}
    for doc, text, *_ in rows:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    found = []
    for doc, text, _, source in rows:
        text = text or ""
        split = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {
            "A": len(split) < 50,
            "B": 100 * len(set(split)) < 65 * len(split),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc is not None and first[text] < doc,
        }
        good, toxic = (doc is not None and any(r[0] == doc and r[c] == 1 for r in labels) for c in (1, 2))
        found.append((source or "", {f for f, x in fails.items() if x}, good, toxic))
    want = {}
    for part in {r[0] for r in found}:
        own, shapley = [r for r in found if r[0] == part], Counter()
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shapley[f] += len(gone)
                redundant = sum(f in r[1] and bool(r[1] & set(order[: step - 1])) for r in own)
                alone = sum(r[1] == {f} for r in own)
                want[part, "".join(order), step] = [len(left), len(gone), redundant, alone, sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    got = document_filter_audit(spark, str(tmp_path))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in got.collect()} == want and got.count() == len(want)

    frame(spark, rows[:0]).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/none/labels.parquet")
    assert document_filter_audit(spark, f"{tmp_path}/none").count() == 0
