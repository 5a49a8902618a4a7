"""Topics and clusters of texts: texts on one subject come together, texts on different subjects don't."""

import random

import pytest

from tessera.plans import text_models

SUBJECTS = {
    "kitchen": "pan pot knife spoon oven plate bowl kettle".split(),
    "garden": "spade rake seed hose soil fence hedge lawn".split(),
    "office": "desk pen paper stapler printer folder lamp chair".split(),
}


@pytest.fixture(scope="module")
def texts(spark):
    draw = random.Random(5)
    rows = [(f"{subject}-{i}", " ".join(draw.choices(words, k=12))) for subject, words in SUBJECTS.items() for i in range(20)]
    return spark.createDataFrame([*rows, ("empty", ""), ("null", None)], "id string, text string").repartition(3)


def shared_subjects(rows, group):
    """Share of texts whose group holds mostly texts on their own subject, and the number of groups."""
    members = {}
    for r in rows:
        members.setdefault(r[group], []).append(r.id.split("-")[0])
    return sum(max(m.count(s) for s in SUBJECTS) for m in members.values()) / (20 * len(SUBJECTS)), len(members)


def test_texts_on_one_subject_share_a_topic(spark, texts):
    rows = text_models.text_topics(texts, 6).collect()
    assert len(rows) == 62 and all(0 <= r.topic < 6 and 0 < r.p_topic <= 1 for r in rows)
    pure, groups = shared_subjects([r for r in rows if "-" in r.id], "topic")
    assert pure > 0.9 and groups >= 3
    odd = {r.id: (r.topic, r.p_topic) for r in rows if "-" not in r.id}
    assert odd == {"empty": (0, pytest.approx(1 / 6)), "null": (0, pytest.approx(1 / 6))}


def test_texts_on_one_subject_share_a_cluster(spark, texts):
    rows = text_models.text_clusters(texts, 3).collect()
    assert len(rows) == 62 and {r.cluster for r in rows if "-" not in r.id} == {0}
    pure, groups = shared_subjects([r for r in rows if "-" in r.id], "cluster")
    assert pure > 0.9 and groups == 3


def test_products_keep_their_groups_on_a_second_run(spark, sf_dir):
    topics = [{r.id: r.topic for r in text_models.product_topics(spark, sf_dir).collect()} for _ in range(2)]
    assert topics[0] == topics[1] and len(set(topics[0].values())) > 5
