"""Topics of the questions that the FAQ leaves unanswered.

A question's topic is the set of words that say what it is about, so word
order, letter case and the way of asking don't matter. A set that differs from
a far more common one by a single word is a variant of it (a typing error, an
aside) and joins its topic. Variants are found by equality: every set is looked
up with each of its words left out, so no two questions are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .retrieval import tokens, with_replies

# Words that only phrase a question, greet or thank.
PHRASING = """
a about also am an and any are as at be been but by can could did do does for from get good had has have hello help
hey hi how i if in into is it its know like may me might morning my need no of ok okay on or our please possible shall
should so some tell thank thanks that the their them there these they this to us want was way we were what when where
which who why will with would yes you your
""".split()
#: Words up to which a set is compared with others; longer ones match only their equals.
VARIANT_WORDS = 20
#: How many times more common than its variant a set must be.
VARIANT_RATIO = 2


def topic_words(text: str) -> Column:
    """The sorted, distinct words of a text that are not mere phrasing."""
    return F.array_sort(F.array_except(tokens(text), F.array(*map(F.lit, PHRASING))))


def variants(sets: DataFrame) -> DataFrame:
    """``topic`` and the ``root`` it belongs to, for ``sets`` of ``topic``
    (sorted words, joined by spaces) and ``messages``; each topic once.

    A topic hangs on its most common neighbour, the first by alphabet among
    equals, if that has at least ``VARIANT_RATIO`` times its messages. Neighbours
    differ by one word and share two or more. As messages at least double with
    every step, a chain of n messages has at most log2(n) links, and following
    it by doubled steps takes log2 of that.
    """
    words = F.split("topic", " ")
    short = sets.where(F.size(words).between(2, VARIANT_WORDS))
    fewer = (short.where(F.size(words) > 2).select("topic", "messages", F.explode(words).alias("word"))
             .select("topic", "messages", F.array_join(F.array_remove(F.split("topic", " "), F.col("word")), " ").alias("less")))
    pairs = fewer.join(short.select(F.col("topic").alias("less"), F.col("messages").alias("less_messages")), "less")
    more_common = lambda a, b: F.col(a) >= VARIANT_RATIO * F.col(b)
    hung = (pairs.where(more_common("less_messages", "messages"))
            .select("topic", (-F.col("less_messages")).alias("rarity"), F.col("less").alias("root"))
            .unionByName(pairs.where(more_common("messages", "less_messages"))
                         .select(F.col("less").alias("topic"), (-F.col("messages")).alias("rarity"), F.col("topic").alias("root")))
            .groupBy("topic").agg(F.min(F.struct("rarity", "root")).alias("best")).select("topic", "best.root"))
    hung = stored(hung, "variants")
    while True:
        above = hung.select(F.col("topic").alias("root"), F.col("root").alias("next"))
        if hung.join(above, "root", "left_semi").isEmpty():
            break
        hung = stored(hung.join(above, "root", "left").select("topic", F.coalesce("next", "root").alias("root")), "variants")
    return sets.select("topic").join(hung, "topic", "left").select("topic", F.coalesce("root", "topic").alias("root"))


def unanswered_topics(messages: DataFrame, knowledge_base: DataFrame) -> DataFrame:
    """The questions that get the fallback reply, by topic, largest first.

    Returns ``topic`` (its words by alphabet), ``question`` (the most common
    wording, the first by alphabet among equals), ``messages``, ``wordings``
    (distinct texts) and ``last_asked``. Messages that ask nothing, such as
    thanks, greetings and bare punctuation, have no topic and are left out.
    Equal texts are put together first, so a very common one costs one row per task.
    """
    texts = messages.groupBy("message").agg(F.count(F.lit(1)).alias("messages"), F.max("ts").alias("last_asked"))
    asked = (with_replies(texts, knowledge_base).where("outcome = 'fallback'")
             .select("message", "messages", "last_asked", F.array_join(topic_words("message"), " ").alias("topic"))
             .where("topic != ''"))
    asked = stored(asked, "unanswered")
    most_common = F.min(F.struct((-F.col("messages")).alias("rarity"), "message")).alias("most_common")
    sets = stored(asked.groupBy("topic").agg(F.sum("messages").alias("messages"), F.max("last_asked").alias("last_asked"),
                                              F.count(F.lit(1)).alias("wordings"), most_common), "topics")
    whole = sets.join(variants(sets.select("topic", "messages")), "topic").groupBy("root").agg(
        F.sum("messages").alias("messages"), F.sum("wordings").alias("wordings"),
        F.max("last_asked").alias("last_asked"), F.min("most_common").alias("most_common"))
    return (whole.select(F.col("root").alias("topic"), F.col("most_common.message").alias("question"),
                         "messages", "wordings", "last_asked")
            .orderBy(F.desc("messages"), "topic"))
