"""Fill-in-the-middle examples against a plain version and their own round trip."""

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm import middle_spans

TEXTS = {
    1: None, 2: "", 3: "one", 4: "Über den Fluß, 12 émotions\n\n😀 end", 5: "has <P> in it", 6: "a < b <S c <M", 7: "x " * 50_000, None: "without an id",
    **{i: f"text {i} has <some> words, and more.\nLine two" for i in range(10, 300)},
}


def plain_example(key, text, seed=1):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_version(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").withColumns({"n": F.lit(1), "form": F.lit("x")})
    examples = middle_spans.fill_in_middle(docs.union(docs.where("doc_id = 4")))
    got = examples.collect()
    assert Counter(r.doc_id for r in got) == Counter([*TEXTS, 4])
    for r in got:
        text = TEXTS[r.doc_id] or ""
        assert tuple(r)[1:6] == plain_example(r.doc_id, text)
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert {r.doc_id: r.text for r in middle_spans.restore_texts(examples).collect()} == {k: v or "" for k, v in TEXTS.items()}


def test_no_documents(spark):
    assert middle_spans.fill_in_middle(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_descriptors_share_their_buffers():
    table = middle_spans.PieceTable([b"abcdef", b"--"])
    table.cut(0, 4)
    table.cut(0, 0)
    assert table.pieces == [(0, 0, 0), (0, 0, 4), (0, 4, 6), (1, 0, 2)]
    assert table.arrange([2, 3, 1, 0]).text() == b"ef--abcd" and table.text() == b"abcdef--"
