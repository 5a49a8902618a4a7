"""Corpus operators against plain Python versions on small tables made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (
    components, distribution_rules, exact_copies, fingerprint_copies, license_digests, line_templates, preference_quality,
    sequence_packing, source_mixture, url_rules, web_archive,
)

WORDS = "the of and to in river stone light walks under green old house near bridge slowly".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def odd_rows():
    """Null, empty, blank and very long texts, copies, a repeated row and a null id."""
    long = "\n".join(prose(i) for i in range(300))
    rows = [
        (1, None, None, None, None), (2, "", "en", "b", 0), (3, " \t\n", "en", "b", 3), (4, prose(1), "en", "a", 9), (5, prose(1) + " ", "en", "a", 9),
        (5, prose(1) + " ", "en", "a", 9), (6, long, "en", None, 9), (7, long.replace("river", "rivers", 1), "en", "a", 9), (8, "Über Éa", "de", "c", 7),
        (None, prose(2), "en", "c", 9),
    ]
    return rows


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    # Columns that the operators use inside must not clash with those of the table.
    return spark.createDataFrame(odd_rows, DOCS).withColumns({c: F.lit("x") for c in ("id", "key", "size", "hash", "line", "drawn", "body")})


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_copies(odd, none):
    for content_hash in (F.md5, lambda c: F.lit("all texts collide")):
        rows = exact_copies.exact_copies(odd, content_hash=content_hash).collect()
        # Of the two rows with id 5 one stays.
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == Counter([
            (1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True), (4, 5, 3, False), (5, 5, 3, True), (5, 5, 3, False),
            (6, 6, 1, True), (7, 7, 1, True), (8, 8, 1, True), (None, None, 1, True),
        ])
        got = {r.doc_id: r for r in rows}
        assert got[8].text_sha256 == hashlib.sha256("ÜberÉa".encode()).hexdigest()
    assert exact_copies.exact_copies(none).count() == 0


def test_near_copies_equal_brute_force(odd, odd_rows, none):
    got = fingerprint_copies.near_copies(odd).collect()
    prints = {}
    for key, text, *_ in odd_rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [int(x) for x in fingerprint_copies.shingle_hashes(text, 3)]
        assert len(hashes) == len(runs)
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    keys = [k for k in prints if k is not None]
    reach = {k: {k} for k in keys}
    for _ in keys:
        for a, b in itertools.permutations(keys, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                reach[a] |= reach[b]
    for row in got:
        assert row.fingerprint == f"{prints[row.doc_id]:016x}"
        if row.doc_id is not None:
            assert row.component_id == min(reach[row.doc_id])
    assert fingerprint_copies.near_copies(none).count() == 0


def test_shingle_hash_is_sparks_xxhash64(spark):
    expected = spark.range(1).select(F.xxhash64(F.lit("a b é"))).first()[0]
    assert int(fingerprint_copies.shingle_hashes("A b é", 3).view(np.int64)[0]) == expected


def test_bit_sliced_distances():
    rng = random.Random(5)
    for radius in (1, 2, 3):
        bucket = np.repeat([0, 1, 2], [1, 70, 130])
        rest = np.array([rng.getrandbits(8 * radius) & rng.getrandbits(8 * radius) for _ in bucket], np.uint64)
        left, right = fingerprint_copies.close_lanes(rest, bucket, 8 * radius, radius)
        near = {
            (i, j) for i, j in itertools.combinations(range(len(rest)), 2)
            if bucket[i] == bucket[j] and int(rest[i] ^ rest[j]).bit_count() <= radius
        }
        assert {(min(p), max(p)) for p in zip(left.tolist(), right.tolist())} == near


def test_components_of_chain_star_and_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 201: 200, 202: 200}


def test_url_rules(spark):
    urls = [
        "http://a.com/x", "https://EXAMPLE.com/en/1", "https://www.example.com/en/", "http://notexample.com/en/", "http://x.net/es/?q#f", "http://x.net/de/",
        "http://com?x", "no scheme", "", None, "http://a.com/x",
    ]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(1))
    got = by_id(url_rules.judge_urls(df, url_rules.PAGE_RULES, "page_id", "url"), "page_id")
    assert [tuple(got[i])[1:] for i in range(len(urls))] == [
        ("a.com", "/x", "com/", "allow"), ("example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("notexample.com", "/en/", "com/", "allow"), ("x.net", "/es/", "net/es/", "block"), ("x.net", "/de/", None, "allow"), ("com", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.com", "/x", "com/", "allow"),
    ]
    assert url_rules.judge_urls(df, [], "page_id", "url").where("rule is not null").count() == 0


def test_targets_share_the_excess():
    assert source_mixture.target_words({"a": 10, "b": 100, None: 90}, {"a": 5, "b": 2, None: 1}, 200) == {"a": 30, "b": 2 * 170 / 3, None: 170 / 3}
    assert source_mixture.cyclic_weights(["b", None, "a", "Z"]) == {"Z": 5, "a": 2, "b": 1, None: 5}


def test_mixture(spark, odd, none):
    docs = spark.createDataFrame([(i, prose(i, 20 + i % 9), "en", "ab"[i % 3 == 0], 1) for i in range(600)], DOCS)
    rows = source_mixture.mix_sources(docs).collect()
    assert sorted(rows) == sorted(source_mixture.mix_sources(docs.repartition(7)).collect())
    for source in "ab":
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 30
        assert {r.taken // r.size for r in own} <= {int(own[0].target // own[0].source_size) + k for k in (0, 1)}
    assert source_mixture.mix_sources(odd).where("taken > 3 * size").count() == 0
    assert source_mixture.mix_sources(odd).count() == 10 and source_mixture.mix_sources(none).count() == 0


def test_documents_repeat_as_the_mixture_takes_them(spark):
    docs = spark.createDataFrame([(i, prose(i, 20 + i % 9), "en", "ab"[i % 3 == 0], 1) for i in range(600)], DOCS)
    mixed = source_mixture.mix_sources(docs).collect()
    assert any(r.target < r.source_size and r.epochs == 0 for r in mixed)
    repeated = source_mixture.repeat_by_epochs(spark, docs, "").groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in repeated} == {r.doc_id: r.epochs for r in mixed if r.epochs}


def test_archive_round_trip(spark, tmp_path):
    big = "é" * 60
    pages = [(1, "u", "x" * 99), (2, "u", "x" * 99), (3, "a\r\nb", big), (7, None, big), (4, "u", None), (5, "u", ""), (None, "u", "y"), (6, "u", "\r\n\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(0)).repartition(2)
    index = web_archive.write_bundles(df, str(tmp_path / "bundles"), frame_bytes=300, bundle_bytes=900)
    got = by_id(web_archive.read_records(index), "record_id")
    assert len(got) == len(pages)
    for key, _, html in pages:
        data = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[key].record_type, got[key].refers_to, got[key].payload) == (("revisit", 3, None) if key == 7 else ("response", None, data))
    place = index.where("record_id = 3").first()
    reader = web_archive.BundleReader(place.bundle)
    record = reader.frame(place.frame)[place.start : place.start + place.length]
    assert web_archive.parse_record(record)[1].decode() == big


def test_licenses(spark, odd, none):
    mit = license_digests.LICENSES["MIT"][0]
    texts = {1: "Copyright (c) 2020 A. Person\n" + mit.upper().replace("\n", " "), 2: "prose\nreleased under the mit  licence\nmore", 3: mit + " but not for you", 4: None, 5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("license", F.lit("x"))
    got = by_id(license_digests.license_matches(docs, license_digests.known_digests(spark)))
    assert {k: (r.license, r.notices) for k, r in got.items()} == {1: ("MIT", ["MIT"]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}
    assert license_digests.license_matches(none, license_digests.known_digests(spark)).count() == 0


def test_licenses_of_rows_without_an_own_id(spark):
    mit = license_digests.LICENSES["MIT"][0]
    texts = [(None, f"Copyright (c) Example, Inc. and its affiliates.\n{mit}"), (None, "prose"), (1, "© Some Person\n" + mit), (1, "Released under the MIT License.\nprose"), (1, "prose")]
    got = license_digests.license_matches(spark.createDataFrame(texts, "doc_id long, text string"), license_digests.known_digests(spark)).collect()
    assert Counter((r.doc_id, r.license, tuple(r.notices)) for r in got) == Counter(
        [(None, "MIT", ()), (None, None, ()), (1, "MIT", ()), (1, None, ("MIT",)), (1, None, ())]
    )


def test_full_license_texts(spark):
    folder = os.path.join(os.path.dirname(license_digests.__file__), "licenses")
    texts = {}
    for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"):
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as f:
            texts[name] = "Copyright (c) 2021 A. Person\n\n" + " \n".join(f.read().split("\n"))
    texts["GPL-3.0 terms"] = texts["GPL-3.0"].partition("How to Apply These Terms")[0]
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    got = by_id(license_digests.license_matches(docs, license_digests.known_digests(spark)))
    assert {k: r.license for k, r in got.items()} == {k: k.split()[0] for k in texts}


def test_recurring_lines_go(spark, odd, none):
    notice = "Session {} opened for the user {} by the night service at the old gate"
    rows = [(i, f"{prose(i)}\n{notice.format(i, WORDS[i % 9])}\nshort line", "en", "a", 1) for i in range(30)]
    got = by_id(line_templates.drop_template_lines(spark.createDataFrame(rows, DOCS)))
    assert got[0].text == rows[0][1]
    assert all(got[i].text == prose(i) for i in range(1, 30))
    # Long lines stay in the first document that has them; a missing id comes before all others.
    cut = line_templates.drop_template_lines(odd)
    left = {5: "", 6: "\n".join(prose(i) for i in range(300) if i not in (1, 2)), 7: ""}
    expected = [tuple(left.get(r.doc_id, v) if c == "text" else v for c, v in zip(odd.columns, r)) for r in odd.collect()]
    assert cut.columns == odd.columns and sorted(map(tuple, cut.collect()), key=str) == sorted(expected, key=str)
    assert line_templates.drop_template_lines(none).count() == 0


def test_long_and_very_short_lines_go(spark):
    passage, saying = prose("passage", 55), prose("saying", 8)
    extra = {i: [f"Page {i}", "All rights reserved."] + [passage, saying] * (i in (3, 7)) for i in range(12)}
    docs = spark.createDataFrame([(i, "\n".join([prose(i), "", *own]), "en", "a", 1) for i, own in extra.items()], DOCS)
    got = by_id(line_templates.drop_template_lines(docs))
    for i, own in extra.items():
        gone = ["All rights reserved."] * (i > 0) + [passage] * (i == 7)
        assert got[i].text == "\n".join([prose(i), "", *[x for x in own if x not in gone]])


def test_rows_of_different_numbers_stay(spark):
    rng = random.Random(6)
    values = lambda n: " ".join(str(rng.randint(0, 10**6)) for _ in range(n))
    header = "Year and quarter with the total of all sales in every region of the country"
    rows = [[header, values(24), f"North {values(20)}", f"sum of the row {values(8)}", values(5), "1 2 3 4 5"] for _ in range(15)]
    docs = spark.createDataFrame([(i, "\n".join(own), "en", "a", 1) for i, own in enumerate(rows)], DOCS)
    got = by_id(line_templates.drop_template_lines(docs))
    assert all(got[i].text == "\n".join(own[1:5] if i else own) for i, own in enumerate(rows))


def test_lines_with_two_recurring_fields_go(spark):
    # Every name and every city recurs, but no more than four documents have the same two.
    notice = "Please note that our guest {} has safely arrived in {} and will stay for the night"
    names, cities = ["Anna", "Bruno", "Clara", "David", "Edith"], ["Bern", "Cologne", "Dublin", "Essen", "Florence"]
    lines = [notice.format(names[i % 5], cities[i // 5 % 5]) for i in range(100)]
    docs = spark.createDataFrame([(i, f"{prose(i)}\n{line}", "en", "a", 1) for i, line in enumerate(lines)], DOCS)
    got = by_id(line_templates.drop_template_lines(docs))
    assert got[0].text == f"{prose(0)}\n{lines[0]}"
    assert all(got[i].text == prose(i) for i in range(1, 100))


def best_packing(items, capacity):
    best = [len(items)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(items):
            best[0] = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= items[i]}.values():
            place(i + 1, [*rooms[:k], rooms[k] - items[i], *rooms[k + 1 :]])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best[0] if items else 0


def test_reduction_keeps_the_best_packing():
    rng = random.Random(3)
    for _ in range(300):
        capacity = rng.choice([10, 20, 37])
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 8))), reverse=True)
        counts = np.bincount(items, minlength=capacity + 1)
        fixed = sum(p.copies for p in sequence_packing.reduce_dominated(counts, capacity))
        rest = [s for s in range(capacity, 0, -1) for _ in range(counts[s])]
        assert fixed + best_packing(rest, capacity) == best_packing(items, capacity)


def test_packed_sequences(odd, odd_rows, none):
    tokenizer = Tokenizer.from_file(MODEL)
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = sequence_packing.pack_pieces(sequence_packing.token_pieces(docs, MODEL, length=256), 256).collect()
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
        assert p.start + p.length == len(ids[p.doc_id])
    assert ids == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t, *_ in odd_rows if k is not None}
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        end = 0
        for p in own:
            assert p.offset == end
            end += p.length
        assert end <= 256
    assert sequence_packing.pack_pieces(sequence_packing.token_pieces(none, MODEL)).count() == 0


def test_words_encode_like_whole_texts():
    tokenizer = Tokenizer.from_file(MODEL)
    with open(MODEL, encoding="utf-8") as f:
        encoder = sequence_packing.WordEncoder(f.read())
    texts = ["İstanbul, ΟΔΟΣ. don't I'll a.b,c... <|endoftext|> x<|startoftext|>.", "\x1c\x85  em ① ½ 12,5.", "!!! ?! , THE The the.", None]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if x.split()]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_rules(spark, odd, none):
    repeated = " ".join(WORDS[:9])
    texts = {i: prose(i, 200) for i in range(40)} | {
        50: "a*# | b$% &" * 50, 51: " ".join(f"zq{i}x" for i in range(200)), 52: f"{repeated} x {repeated} y {repeated}\nline\nline\n \n", 53: None, 54: "two words",
        60: " ".join(random.Random(i).choice(["река", "камень", "свет", "старый", "дом", "мост", "медленно", "зелёный"]) for i in range(120)) + ".",
    }
    got = by_id(distribution_rules.distribution_rules(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    for key, text in texts.items():
        assert tuple(got[key])[1:6] == plain_counts(text)
    assert all(got[i].kept for i in [*range(40), 60])
    assert not any(got[i].kept for i in range(50, 55)) and got[52].base_failed and not got[51].base_failed
    assert distribution_rules.distribution_rules(odd).count() == 10 and distribution_rules.distribution_rules(none).count() == 0


def test_preferences_separate_held_out_texts(spark, sf_dir, odd, none):
    scored = preference_quality.document_quality(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held = scored.where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in held)
    assert np.mean([r.predicted == r.quality for r in held]) > 0.95
    unlabelled = preference_quality.fit_preferences(odd, spark.createDataFrame([], "doc_id long, quality int"))
    scores = odd.select(unlabelled.score(preference_quality.features_of("text")).alias("s")).collect()
    assert all(r.s == pytest.approx(0.3) for r in scores)
    assert none.select(preference_quality.features_of("text")).count() == 0


def test_pipeline_from_documents_to_sequences(spark, sf_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    kept, texts = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = texts or {r.doc_id: r.text for r in docs.collect()}
        kept = corpus_pipeline.saved(stage(spark, kept, sf_dir), "stage")
        assert kept.columns == docs.columns
        texts = {r.doc_id: r.text for r in kept.collect()}
        assert texts and set(texts) <= set(before), name
        if name != "line dedup":
            assert all(before[k] == v for k, v in texts.items())
    pieces = corpus_pipeline.run(spark, sf_dir).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n == r.end <= 2048 for r in pieces)
