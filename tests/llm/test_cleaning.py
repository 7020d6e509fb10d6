"""Cleaning stages on rows whose ids are missing or repeated."""

import random

import pytest

from followcast.llm import cleaning

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def prose():
    """Invented texts of 40 words without common passages."""
    rnd = random.Random(8)
    return [" ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(6)]


def table(spark, rows):
    return spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in rows], SCHEMA)


def texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_of_repeated_rows_stays(spark, prose):
    a, b, c = prose[:3]
    docs = table(spark, [(1, a)] * 3 + [(1, b), (None, b), (None, c), (None, c), (5, c + " more"), (6, " "), (6, " ")])
    kept = cleaning.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert texts(kept) == sorted([(1, a), (1, b), (5, c + " more"), (6, " ")], key=str)


def test_passages_are_cut_row_by_row(spark, prose):
    a, b, c, d = prose[:4]
    docs = table(spark, [(1, a), (2, f"{b} {a}"), (2, f"{c} {a}"), (None, f"{d} {a}")])
    kept = cleaning.without_repeated_passages(spark, docs, "")
    assert [(k, t.strip()) for k, t in texts(kept)] == sorted([(1, a), (2, b), (2, c), (None, d)], key=str)


def test_benchmark_passages_in_rows_without_an_id(spark, prose, tmp_path):
    a, b, c = prose[:3]
    spark.createDataFrame([("x", a)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, [(None, f"{b} {a}"), (None, b), (3, a), (3, c)])
    kept = cleaning.without_benchmark_passages(spark, docs, str(tmp_path))
    assert texts(kept) == sorted([(None, b), (3, c)], key=str)


def test_short_benchmark_items_cost_no_document(spark, prose, tmp_path):
    a, b, c = prose[:3]
    items = [("x", "Yes."), ("y", a), ("z", "What is it?")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    passage = " ".join(a.split()[3:14])
    docs = table(spark, [(1, f"{b} yes {c}"), (2, f"{b} {passage}"), (3, "yes"), (4, f"what is it? {c}"), (5, "")])
    assert [k for k, _ in texts(cleaning.without_benchmark_passages(spark, docs, str(tmp_path)))] == [1, 4, 5]


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_all_stages_on_odd_rows(spark, prose, tmp_path, rows):
    a, b, c, d, e = prose[:5]
    odd = [(1, a), (2, a), (3, f"{b} {a}"), (None, c), (None, None), (4, ""), (5, f"{d} {e}"), (5, f"{d} {e}"), (6, e)]
    docs = table(spark, [(k, t or "") for k, t in odd] if rows == "odd" else [])
    # Columns with the names that stages use for their own.
    for name in ("any", "rest", "cut", "score", "row", "left", "spans"):
        docs = docs.withColumn(name, docs.n_chars)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("x", e)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = [
        ("toxicity", cleaning.without_toxic), ("near_duplicates", cleaning.without_near_duplicates),
        ("repeated_passages", cleaning.without_repeated_passages), ("benchmark_passages", cleaning.without_benchmark_passages),
    ]
    kept = cleaning.run_stages(spark, str(tmp_path), stages)
    assert kept.columns == docs.columns
    want = [(1, a), (3, b), (None, c), (None, ""), (4, "")] if rows == "odd" else []
    assert [(k, t.strip()) for k, t in texts(kept)] == sorted(want, key=str)
    pieces = cleaning.packed(spark, kept, str(tmp_path)).collect()
    assert len({r.sequence_id for r in pieces}) == (rows == "odd") and len(pieces) == len(want)
