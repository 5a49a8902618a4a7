"""URL rules, source mixing and quality verdicts against plain versions that look at every row in turn."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_corpus_operators import DOCS, plain_counts, prose

from tessera.llm import distribution_rules, source_mixture, url_rules


def plain_verdict(url, rules):
    host, path = "", ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min(i for i in (*(rest.find(c) for c in "/?#"), len(rest)) if i >= 0)
        host, path = rest[:end].lower(), re.split("[?#]", rest[end:])[0]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == "block"), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_every_url_meets_every_rule(spark):
    rng = random.Random(4)

    def host():
        return ".".join(rng.choices(["a", "b", "shop", "com", "net"], k=rng.randint(1, 4)))

    def path():
        return "".join(rng.choices(["/", "/en", "/x", "?q", "#f", "en/"], k=rng.randint(0, 4)))

    rules = [url_rules.Rule(rng.choice(["allow", "block"]), host(), "/" + path().translate({63: None, 35: None}).lstrip("/")) for _ in range(60)]
    urls = [rng.choice(["http://", "https://", "HTTP://", "", "x://y://"]) + rng.choice([str.upper, str])(host()) + path() for _ in range(1500)] + [None, "", "://"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_rules.judge_urls(df, rules, "page_id", "url").collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert len({r.rule for r in rows}) > 10


def test_mixture_takes_the_first_keys_up_to_the_budget(spark):
    docs = spark.createDataFrame([(i, prose(i, 5 + i * 7 % 90), "en", "abcd"[i % 7 % 4], 1) for i in range(900)], DOCS)
    draw = F.pmod(F.xxhash64(F.lit(11), F.col("doc_id"), F.regexp_count("text", F.lit(r"\S+")).cast("long")), F.lit(2**52))
    keys = {r.doc_id: -np.log((r.draw + 0.5) / 2.0**52) / r.weight for r in docs.select("doc_id", draw.alias("draw"), source_mixture.letter_share(F.col("text")).alias("weight")).collect()}
    sources = defaultdict(list)
    for r in source_mixture.mix_sources(docs).collect():
        sources[r.source].append(r)
    assert len(sources) == 4
    for rows in sources.values():
        full, budget = divmod(rows[0].target, rows[0].source_size)
        drawn, words = set(), 0
        rows.sort(key=lambda r: keys[r.doc_id])
        for r in rows:
            if words + r.size > budget:
                break
            drawn.add(r.doc_id)
            words += r.size
        left = budget - words
        closing = min((abs(r.size - left), keys[r.doc_id], r.doc_id) for r in rows if r.doc_id not in drawn)
        if closing[0] < left:
            drawn.add(closing[2])
        assert {r.doc_id: r.epochs for r in rows} == {r.doc_id: full + (r.doc_id in drawn) for r in rows}


def histograms(text):
    """Language, character classes and uses of common words, both as shares."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    characters = [len(re.findall(p, text)) for p in (r"[#*$%&|<>]", "[A-Z]", "[0-9]", r"[.,;:'\"?!()\-]")]
    characters.append(len("".join(words)) - sum(characters))
    usual = [w.lower().rstrip(".,;:!?") for w in words]
    number = {k: sum(w in common for w in usual) for k, common in sorted(distribution_rules.COMMON_WORDS.items())}
    language = max(number, key=number.get)
    if not number[language]:
        return None, np.array(characters) / sum(characters), None
    uses = [usual.count(w) for w in distribution_rules.COMMON_WORDS[language]] + [len(words) - number[language]]
    return language, np.array(characters) / sum(characters), np.array(uses) / len(words)


def distance(p, q):
    def entropy(x):
        return -sum(v * np.log2(v) for v in x if v > 0)

    return np.sqrt(max(0.0, entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2))


def test_verdicts_follow_from_histograms(spark):
    rng = random.Random(8)
    german = "der die und in Haus Fluss Stein nicht ein langsam alte Brücke".split()
    texts = {i: prose(i, 30 + i) for i in range(60)} | {100 + i: " ".join(rng.choices(german, k=60 + i)) + "." for i in range(40)}
    # From prose to rows of codes and symbols, in small steps.
    texts |= {200 + i: " ".join(f"{rng.randrange(10**6)}#{i}" if rng.random() < i / 40 else w for w in prose(i, 150).split()) for i in range(40)}
    texts |= {300 + i: " ".join(f"{chr(1072 + rng.randrange(30))}{rng.randrange(10 ** (i % 5))}" for _ in range(80)) for i in range(10)}
    known = {i: histograms(t) for i, t in texts.items()}
    passed = {i: c[0] >= 20 and 100 * c[4] <= 30 * c[0] for i, t in texts.items() for c in [plain_counts(t)]}
    judged = [k for i, k in known.items() if passed[i] and k[0]]
    means = {lang: [np.mean([k[j] for k in judged if k[0] == lang], axis=0) for j in (1, 2)] for lang in {k[0] for k in judged}}
    overall = np.mean([k[1] for k in judged], axis=0)

    def kept(i):
        n, (language, characters, uses) = len(texts[i].split()), known[i]
        far = distance(characters, means[language][0]) + distance(uses, means[language][1]) if language in means else distance(characters, overall)
        return passed[i] and (n < 50 or far <= 0.25 + 2 / np.sqrt(n))

    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = distribution_rules.distribution_rules(df).collect()
    verdicts = {r.doc_id: r.kept for r in rows}
    assert verdicts == {i: kept(i) for i in texts}
    assert {verdicts[i] for i in range(200, 240)} == {True, False}

    # With saved references a text alone gets the verdict that it gets among the others.
    references = distribution_rules.language_references(df).checkpoint()
    assert references.count() == len(means) + 1
    for part in (df.where("doc_id >= 200"), df.where("doc_id = 239")):
        assert all(r.kept == verdicts[r.doc_id] for r in distribution_rules.distribution_rules(part, references=references).collect())
    english = references.where("language = 'en' or language is null")
    strange = distribution_rules.distribution_rules(df.where("doc_id between 100 and 139"), references=english).collect()
    assert all(r.kept and r.character_distance == pytest.approx(distance(known[r.doc_id][1], overall)) for r in strange)
