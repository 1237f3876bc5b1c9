"""Topics of unanswered questions, on chats made up for the test."""

from __future__ import annotations

import datetime as dt

from rentlane.operators.topics import unanswered_topics, variants
from rentlane.plans.retrieval import answer_messages, faq_gaps

from .conftest import data_dir

FAQ = [(0, "How do I book a car?", "On the booking page."), (1, "Opening hours", "From 8 to 18.")]


def _topics(spark, texts):
    start = dt.datetime(2025, 7, 1)
    rows = [(i, f"s{i % 7}", start + dt.timedelta(minutes=i), t) for i, t in enumerate(texts)]
    chats = spark.createDataFrame(rows, "message_id long, session_id string, ts timestamp_ntz, message string")
    return unanswered_topics(chats, spark.createDataFrame(FAQ, "kb_id long, question string, answer string")).collect()


def test_rewordings_share_a_topic_and_the_largest_comes_first(spark):
    texts = (["Can I bring my dog along?"] * 3 + ["is it possible to bring a DOG along", "  I want to bring the dog along ?? "]
             + ["Do you rent child seats?"] * 8 + ["rent child seats please", "do you rent child seats anywhere"]
             + ["How do I book a car?", "thanks", "hi", "??", "   ", "", None])
    got = _topics(spark, texts)
    assert [(r.topic, r.question, r.messages, r.wordings) for r in got] == [
        ("child rent seats", "Do you rent child seats?", 10, 3), ("along bring dog", "Can I bring my dog along?", 5, 3)]
    assert got == _topics(spark, texts)
    assert got[0].last_asked == dt.datetime(2025, 7, 1, 0, 14)


def test_odd_texts_and_an_empty_log(spark):
    assert _topics(spark, []) == []
    long = " ".join(f"w{i}" for i in range(30_000))
    got = _topics(spark, [long, long + " w1", "我可以带狗吗", "dog", "cat"])
    assert [r.messages for r in got] == [2, 1, 1, 1]


def test_variants_follow_chains_to_the_most_common_set(spark):
    sets = {"a b": 100, "a b c": 40, "a b c d": 9, "a b c d e": 2, "a b c d e f": 1, "a b x": 60, "p q": 5, "p q r": 5, "a": 900}
    got = {r.topic: r.root for r in variants(spark.createDataFrame(list(sets.items()), "topic string, messages long")).collect()}

    def root(topic):
        words = set(topic.split())
        near = [(-n, t) for t, n in sets.items() if n >= 2 * sets[topic] and len(words ^ set(t.split())) == 1
                and len(words & set(t.split())) > 1]
        return root(min(near)[1]) if near else topic

    assert got == {t: root(t) for t in sets}
    assert got["a b c d e f"] == "a b" and got["a b x"] == "a b x" and got["p q r"] == "p q r"


def test_topics_cover_the_unanswered_questions(spark):
    folder = data_dir("sf0.01")
    got = faq_gaps(spark, folder).collect()
    unanswered = answer_messages(spark, folder).where("outcome = 'fallback'").count()
    assert 0 < sum(r.messages for r in got) <= unanswered
    assert [r.messages for r in got] == sorted((r.messages for r in got), reverse=True)
