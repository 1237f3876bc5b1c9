"""URL filter: rules first, then a classifier of the address itself.

The classifier is a logistic regression over hashed character n-grams of the
host and the path, fitted to a small labelled table. All of it runs as
DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled_urls import ALLOWED, BLOCKED

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for null or without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, else null.

    A rule is a host, a slash and the beginning of a path; it fits its host
    and all subdomains.
    """
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in ordered], F.lit(None).cast("string"))


def ngrams(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """Character n-grams of host and path, marked by where they are from."""
    def grams(text: Column, mark: str, n: int) -> Column:
        framed = F.concat(F.lit("^"), text, F.lit("$"))
        last = F.greatest(F.length(framed) - n + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n))))

    return F.concat(*[grams(text, mark, n) for text, mark in ((host, "h"), (path, "p")) for n in sizes])


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The library's own small table: ``url`` and ``label`` (1: block)."""
    rows = [(u, 1.0) for u in BLOCKED] + [(u, 0.0) for u in ALLOWED]
    return spark.createDataFrame(rows, "url string, label double")


def with_parts(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` and ``path``."""
    return urls.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})


def fit(labelled: DataFrame, columns: int = 1 << 16) -> PipelineModel:
    """Learn from ``url`` and ``label`` which addresses to block."""
    terms = HashingTF(numFeatures=columns, binary=True, inputCol="grams", outputCol="features")
    rows = terms.transform(with_parts(labelled).withColumn("grams", ngrams(F.col("host"), F.col("path"))))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(rows.select("features", "label").coalesce(1))
    return PipelineModel([terms, model])


def judge(urls: DataFrame, block: list[str], allow: list[str], labelled: DataFrame, threshold: float = 0.5,
          id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (the longest that fits; null if none), ``verdict`` (the rule's, else the
    classifier's) and ``score`` (the classifier's probability of block).
    The default ``threshold`` makes the fewest errors on addresses held out
    from the library's own table.
    Null URLs and those without ``://`` have an empty host and path, which no
    rule fits. Other columns are ignored; an empty table gives no rows.
    """
    model = fit(labelled)
    parts = with_parts(urls.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")))
    scored = model.transform(parts.withColumn("grams", ngrams(F.col("host"), F.col("path"))))
    score = vector_to_array("probability")[1]
    rule = matching_rule(F.col("host"), F.col("path"), [*block, *allow])
    return (scored.select("page_id", "host", "path", rule.alias("rule"), score.alias("score"))
            .select("page_id", "host", "path", "rule",
                    F.when(F.col("rule").isin(block), "block").when(F.col("rule").isin(allow), "allow")
                    .when(F.col("score") >= threshold, "block").otherwise("allow").alias("verdict"), "score"))
