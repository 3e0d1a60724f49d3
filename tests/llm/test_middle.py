"""Fill-in-the-middle examples against a plain tokenizer, round trips and odd rows. All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hybridrec.llm.middle import ChunkedText, MiddleFormat, chunk_bounds, fill_in_middle, middle_digests, restored_text
from hybridrec.llm.words import text_bytes
from tests.llm.texts import SPACE, corpus, documents

TOKENS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def expected(doc_id, text):
    """Token count, form, lengths and example of one text, by the definition."""
    text = text or ""
    tokens = TOKENS.findall(text)
    draws = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    first, second, change, order = (int(draws[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or change % 100 >= 50:
        return len(tokens), "plain", None, None, text
    begin, end = sorted((first % (len(tokens) + 1), second % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:begin], tokens[begin:end], tokens[end:]))
    if order % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    rng = random.Random(5)
    passage = " ".join(rng.choice(["Été", "字", "a", "word\n", "😀"]) for _ in range(3000))
    return [*(passage[i:] for i in range(0, 60, 3)), "x" * 20_000, " " * 20_000, "\t\n", "a ", " a", "\xa0b\x1c c", "<P", "<<S", "a <M> b", "S>x<P"] * 3


def test_examples_equal_the_definition(spark):
    rows = corpus() + [(1000 + i, text, "en", "s", 0, "", 0) for i, text in enumerate(odd_texts())]
    found = {row["doc_id"]: tuple(row)[1:] for row in fill_in_middle(documents(spark, rows)).collect()}
    assert found == {row[0]: expected(row[0], row[1]) for row in rows}
    assert {form for _, form, *_ in found.values()} == {"plain", "psm", "spm"}


def test_texts_are_restored_with_any_marks(spark):
    form = MiddleFormat(prefix="|.*|", suffix="(", middle="\\E+", changed=100, suffix_first=50)
    rows = [(i, text, "en", "s", 0, "", 0) for i, text in enumerate(odd_texts())]
    restored = fill_in_middle(documents(spark, rows), form).select("doc_id", restored_text(marks=form.marks).alias("text"))
    assert {row["doc_id"]: row["text"] for row in restored.collect()} == {row[0]: row[1] for row in rows}


@pytest.mark.parametrize("text", odd_texts()[::4])
def test_every_cut_lies_behind_a_token(text):
    data, bounds = text_bytes(pa.array([text]))
    chunked = ChunkedText(text.encode(), chunk_bounds(data, bounds).tolist())
    ends = np.cumsum([0, *map(len, TOKENS.findall(text))]).tolist()
    assert len(chunked) == len(ends) - 1
    for k in {0, 1, len(ends) // 3, len(ends) // 2, len(ends) - 1}:
        at, chars = chunked.cut(k)
        assert chars == ends[k] and text.encode()[:at].decode() == text[:chars]


def test_shared_passages_give_equal_chunks():
    rng = random.Random(3)
    shared = "".join(rng.choice("abcdefgh ") for _ in range(50_000))
    chunks = []
    for text in ("one " + shared, "quite another beginning " + shared):
        data, bounds = text_bytes(pa.array([text]))
        at = chunk_bounds(data, bounds).tolist()
        chunks.append({text.encode()[a:b] for a, b in zip(at, at[1:], strict=False)})
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 2 > 20


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "one two three", None, None, None, None, None)] * 2
    assert len({tuple(row) for row in fill_in_middle(documents(spark, rows)).collect()}) == 1
    assert fill_in_middle(documents(spark, [])).count() == 0


def test_digests_of_a_stored_corpus(spark, tmp_path):
    documents(spark, corpus()).write.parquet(str(tmp_path / "documents.parquet"))
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    texts = {row[0]: row[1] for row in corpus()}
    for row in middle_digests(spark, str(tmp_path)).collect():
        n, form, prefix, middle, example = expected(row["doc_id"], texts[row["doc_id"]])
        assert tuple(row)[1:] == (n, form, prefix, middle, digest(example), digest(texts[row["doc_id"]]))
