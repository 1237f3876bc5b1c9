"""Vector retrieval: encode texts, find nearest corpus vectors, answer chat
messages from the FAQ.

The default sentence encoder is feature hashing (Weinberger et al., 2009):
lower-cased word tokens are hashed into ``dim`` signed buckets and the
vector is scaled to unit length, all in native expressions so it runs
inside whole-stage code generation. It matches words, not meaning; a
caller with a trained model passes ``pandas_encoder`` instead, which runs
the model once per Arrow batch on the executors.

Distances are squared Euclidean, computed in double precision. Search cuts
corpus and queries into blocks of bounded size; every (corpus block, query
block) pair is one cogroup, and the winners of the blocks are merged with a
partial ``min`` aggregate. A kernel first ranks a block's vectors by one matrix
product, then measures the few that can be closest. Sentence vectors have many
dimensions and little structure, so bounds from clusters exclude hardly any of
them; a plain scan needs no index and no tuning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VECTOR = T.ArrayType(T.FloatType())
# Reply when a message is empty, and when no stored answer is close enough.
EMPTY_REPLY = "Type a question and we will look it up for you."
FALLBACK_REPLY = "Our FAQ has nothing on this yet. The rental desk can help you with it."
# Least similarity (0 to 1) at which a stored answer is used.
ANSWER_SIMILARITY = 0.6
# FAQ entries that go to the workers together; a longer FAQ takes several turns.
FAQ_BLOCK = 5000


def tokens(text: str | Column) -> Column:
    """Lower-cased runs of letters and digits of any script."""
    c = F.col(text) if isinstance(text, str) else text
    spaced = F.regexp_replace(F.lower(c), r"(?U)[^\p{L}\p{N}]+", " ")
    return F.filter(F.split(F.trim(spaced), " "), lambda t: t != "")


def _hashed_tokens(text: str | Column, dim: int) -> Column:
    """(bucket, sign) per word token."""
    return F.transform(tokens(text), lambda t: F.struct(
        F.pmod(F.xxhash64(t), F.lit(dim)).alias("b"),
        F.when(F.pmod(F.xxhash64(F.concat(t, F.lit("#sign"))), F.lit(2)) == 0, 1.0)
        .otherwise(-1.0).alias("s")))


def _bucket_sums(hashed: Column, dim: int) -> Column:
    """Dense vector of per-bucket sign sums, folding the tokens in one pass
    (the token list is the fold's input, so it is computed once)."""
    return F.aggregate(hashed, F.array_repeat(F.lit(0.0), dim), lambda acc, h: F.transform(
        acc, lambda x, j: x + F.when(j == h["b"], h["s"]).otherwise(F.lit(0.0))))


def _norm(raw: Column) -> Column:
    return F.sqrt(F.aggregate(raw, F.lit(0.0), lambda acc, x: acc + x * x))


def _unit(raw: Column, norm: Column, dim: int) -> Column:
    # The norm enters as an argument, never inside a lambda body, so the
    # optimizer cannot inline it into a per-element evaluation.
    return F.when(norm > 0, F.zip_with(raw, F.array_repeat(norm, dim),
                                       lambda x, n: (x / n).cast("float")))


def hashing_vector(text: str | Column, dim: int = 256) -> Column:
    """Unit-length signed feature-hashing vector of a text's word tokens;
    null for a null text or one without tokens, so it never matches."""
    raw = _bucket_sums(_hashed_tokens(text, dim), dim)
    return _unit(raw, _norm(raw), dim)


def _token_codes(text: str | Column, dim: int) -> Column:
    """Each token as bucket * 2 + sign bit (0 adds, 1 subtracts)."""
    return F.transform(tokens(text), lambda t: F.pmod(F.xxhash64(t), F.lit(dim)) * 2
                       + F.pmod(F.xxhash64(F.concat(t, F.lit("#sign"))), F.lit(2)))


_DENSIFIERS: dict = {}


def _densifier(dim: int):
    """Arrow-batched UDF turning token codes into unit vectors with NumPy.

    Tokenising and hashing stay in native expressions; only the scatter-add
    into ``dim`` buckets runs in Python, once per batch of rows, in O(tokens)
    per text instead of the O(tokens x dim) an array fold costs.
    """
    if dim not in _DENSIFIERS:
        import numpy as np
        import pandas as pd

        def densify(codes):
            out = []
            for c in codes:
                if c is None or len(c) == 0:
                    out.append(None)
                    continue
                c = np.asarray(c, dtype="int64")
                v = np.bincount(c // 2, weights=1.0 - 2.0 * (c % 2), minlength=dim)
                norm = float(np.sqrt(np.dot(v, v)))
                out.append(None if norm == 0 else (v / norm).astype("float32"))
            return pd.Series(out, dtype=object)

        # Real classes, not postponed strings, so Spark can read the UDF kind.
        densify.__annotations__ = {"codes": pd.Series, "return": pd.Series}
        _DENSIFIERS[dim] = F.pandas_udf(densify, VECTOR)
    return _DENSIFIERS[dim]


def with_hashing_vector(df: DataFrame, text_col: str, dim: int = 256,
                        out_col: str = "embedding") -> DataFrame:
    """``df`` plus the unit-length signed feature-hashing vector of a text's
    word tokens (null for a null text or one without tokens); the same
    vector as ``hashing_vector``, built through ``_densifier``."""
    return df.withColumn(out_col, _densifier(dim)(_token_codes(text_col, dim)))


def pandas_encoder(encode: Callable, dim: int) -> Callable[[Column], Column]:
    """Wrap a batch encoder (list of texts -> n x dim array) as a column
    function. It runs once per Arrow batch on the executors."""
    import numpy as np
    import pandas as pd

    def _encode(batches):
        for texts in batches:
            vectors = np.asarray(encode(texts.fillna("").tolist()), dtype="float32")
            yield pd.Series(list(vectors.reshape(len(texts), dim)))

    _encode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    udf = F.pandas_udf(_encode, VECTOR)
    return lambda c: udf(F.col(c) if isinstance(c, str) else c)


def embed_texts(df: DataFrame, text_col: str, dim: int = 256,
                encoder: Callable[[Column], Column] | None = None,
                out_col: str = "embedding") -> DataFrame:
    """``df`` plus a dense vector of ``text_col`` from one sentence encoder."""
    if encoder is None:
        return with_hashing_vector(df, text_col, dim, out_col)
    return df.withColumn(out_col, encoder(F.col(text_col)))


#: Bytes of vectors in a block, counted in double precision.
BLOCK_BYTES = 64 << 20
#: Numbers that a kernel holds at once beside its two blocks.
KERNEL_CELLS = 4_000_000


def _closest(finalists: int | None) -> Callable:
    """Cogroup kernel: the closest vector of a corpus block for each query of a
    query block.

    A matrix product gives every distance up to a rounding error. Measured
    again are all vectors that this error allows to be closest or, with
    ``finalists``, that many of a ranking in single precision.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def by_length(block: pa.Table) -> Iterator[tuple]:
        block = block.filter(pc.is_valid(block["v"]))
        lengths = pc.list_value_length(block["v"]).to_numpy()
        for n in np.unique(lengths).tolist():
            part = block.filter(pa.array(lengths == n))
            x = pc.list_flatten(part["v"]).to_numpy().astype("float64").reshape(len(part), n)
            whole = np.isfinite(x).all(axis=1)
            if whole.any():
                yield n, part["id"].to_numpy()[whole], x[whole]

    def candidates(q: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        c2 = (c * c).sum(axis=1)
        if finalists:
            rough = c2.astype("float32") - 2 * (q.astype("float32") @ c.astype("float32").T)
            most = min(finalists, len(c))
            best = np.argpartition(rough, most - 1, axis=1)[:, :most]
            return np.repeat(np.arange(len(q)), most), best.ravel()
        rough = c2 - 2 * (q @ c.T)
        size = np.sqrt((q * q).sum(axis=1)) + np.sqrt(c2.max())
        error = (q.shape[1] + 8) * np.finfo("float64").eps * size * size
        return np.nonzero(rough <= (rough.min(axis=1) + 2 * error)[:, None])

    def kernel(queries: pa.Table, corpus: pa.Table) -> pa.Table:
        known = {n: (ids, x) for n, ids, x in by_length(corpus)}
        found = [(np.empty(0, "int64"), np.empty(0), np.empty(0, "int64"))]
        for n, qid, q in by_length(queries):
            if n not in known:
                continue
            cid, c = known[n]
            step = max(1, KERNEL_CELLS // len(c))
            for at in range(0, len(q), step):
                row, col = candidates(q[at:at + step], c)
                row = row + at
                few = max(1, KERNEL_CELLS // max(n, 1))
                d = np.concatenate([((q[row[i:i + few]] - c[col[i:i + few]]) ** 2).sum(axis=1)
                                    for i in range(0, len(row), few)])
                order = np.lexsort((cid[col], d, row))
                first = order[np.unique(row[order], return_index=True)[1]]
                found.append((qid[row[first]], d[first], cid[col[first]]))
        return pa.table(dict(zip(("query_id", "d", "id"), map(np.concatenate, zip(*found)))))

    return kernel


def _search(queries: DataFrame, corpus: DataFrame, finalists: int | None, block_bytes: int) -> DataFrame:
    def blocks(df: DataFrame) -> int:
        numbers = df.agg(F.sum(F.size("v").cast("long"))).collect()[0][0] or 0
        return max(1, -(-8 * numbers // block_bytes))

    def cut(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """``df`` in ``n_own`` blocks, each copied for every block of the other side."""
        return df.select(F.pmod(F.xxhash64("id"), F.lit(n_own)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other),
                         F.col("id").cast("long").alias("id"), "v")

    queries, corpus = (df.select("id", "v") for df in (queries, corpus))
    asked, known = (df.filter(F.col("v").isNotNull()) for df in (queries, corpus))
    n_asked, n_known = blocks(asked), blocks(known)
    pair = ["q_block", "c_block"]
    hits = (cut(asked, "q_block", n_asked, "c_block", n_known).groupBy(*pair)
            .cogroup(cut(known, "c_block", n_known, "q_block", n_asked).groupBy(*pair))
            .applyInArrow(_closest(finalists), "query_id long, d double, id long"))
    best = hits.groupBy("query_id").agg(F.min(F.struct("d", "id")).alias("best"))
    return (queries.select(F.col("id").alias("query_id")).join(best, "query_id", "left")
            .select("query_id", F.col("best.id").alias("neighbor_id"), F.col("best.d").alias("distance")))


def nearest_neighbor(queries: DataFrame, corpus: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Exact nearest corpus vector per query by squared distance.

    ``queries`` and ``corpus`` have columns ``id`` and ``v``. Only corpus
    vectors of the query's length count; ties go to the lower id. Vectors that
    are null or hold a null, NaN or infinite number match nothing. Queries
    without a match get nulls. Returns query_id, neighbor_id, distance.
    """
    return _search(queries, corpus, None, block_bytes)


def approx_nearest_neighbor(queries: DataFrame, corpus: DataFrame, finalists: int = 8,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Nearest corpus vector per query, with rare misses for half the arithmetic.

    As ``nearest_neighbor``, but vectors are ranked in single precision and only
    the first ``finalists`` of each block are measured. A miss needs that many
    vectors whose distances differ by less than single precision can tell. The
    returned distance is the exact distance to the returned neighbour.
    """
    return _search(queries, corpus, finalists, block_bytes)


def _faq_matcher(faq: list, n_questions: int, frequency: dict[str, int]) -> Callable[[Column, Column], Column]:
    """Column function (words, message) -> best entry and its similarity.

    The result's order is that of preference: similarity, whether the message
    is the question itself, and the negated kb_id.

    ``faq`` holds (kb_id, question, words). A word weighs more the fewer
    questions have it, and a word that no question has weighs most, so what
    a message asks beside the FAQ's topics counts against a match.
    """
    import math

    import pandas as pd

    def weight(word: str) -> float:
        return math.log(1 + n_questions / frequency.get(word, 0.5)) ** 2

    exact, postings, norms = {}, {}, {}
    for kb_id, question, words in sorted(faq, key=lambda entry: entry[0]):
        exact.setdefault(question, kb_id)
        norms[kb_id] = math.sqrt(sum(map(weight, set(words))))
        for word in set(words):
            postings.setdefault(word, []).append((kb_id, weight(word)))
    unknown = weight("")

    def best(words, message):
        if message in exact:
            return 1.0, True, -exact[message]
        shared, norm = {}, 0.0
        for word in set(words if words is not None else ()):
            found = postings.get(word)
            norm += weight(word) if word in frequency else unknown
            for kb_id, w in found or ():
                shared[kb_id] = shared.get(kb_id, 0.0) + w
        if not shared:
            return 0.0, False, None
        score, kb_id = max((round(w / (norms[k] * math.sqrt(norm)), 9), -k) for k, w in shared.items())
        return min(score, 1.0), False, kb_id

    def match(words: pd.Series, message: pd.Series) -> pd.DataFrame:
        found = [best(w, m) for w, m in zip(words, message)]
        return pd.DataFrame({"similarity": [s for s, _, _ in found], "exact": [e for _, e, _ in found],
                             "negated_id": pd.array([k for _, _, k in found], dtype="Int64")})

    match.__annotations__ = {"words": pd.Series, "message": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(match, "similarity double, exact boolean, negated_id bigint")


def answer_messages(messages: DataFrame, knowledge_base: DataFrame,
                    least_similarity: float = ANSWER_SIMILARITY) -> DataFrame:
    """Answer each message with the stored answer of the most similar FAQ
    question, if it is similar enough.

    Similarity is the cosine of the two texts' words, weighted by how few FAQ
    questions have them; without a shared word it is zero. Messages are
    scored where they lie, against blocks of the FAQ. outcome is
    ``empty_message`` for a null or empty message, ``fallback`` when nothing
    is similar enough or the stored answer is empty, else ``answered``. No
    text is generated.
    """
    found = with_replies(messages.select("message_id", "session_id", "ts", "message"), knowledge_base, least_similarity)
    return found.select("message_id", "session_id", "ts", "outcome", "kb_id", "similarity", "reply")


def with_replies(texts: DataFrame, knowledge_base: DataFrame, least_similarity: float = ANSWER_SIMILARITY) -> DataFrame:
    """``texts`` plus outcome, kb_id, similarity and reply for its column
    ``message``, as ``answer_messages`` gives them."""
    kb = knowledge_base.filter(F.col("question").isNotNull() & (F.trim("question") != ""))
    questions = kb.select("kb_id", "question", tokens("question").alias("words"))
    frequency = {r["word"]: r["n"] for r in questions.select(F.explode(F.array_distinct("words")).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_questions = questions.count()
    blocks = -(-n_questions // FAQ_BLOCK)
    x = texts
    best = F.struct(F.lit(0.0).alias("similarity"), F.lit(None).cast("bigint").alias("negated_id"))
    for i in range(blocks):
        faq = questions.filter(F.pmod(F.xxhash64("kb_id"), F.lit(blocks)) == i).collect()
        matcher = _faq_matcher([tuple(r) for r in faq], n_questions, frequency)
        x = x.withColumn("_block", matcher(tokens("message"), F.col("message")))
        x = x.withColumn("_best", F.greatest("_block", "_best") if i else F.col("_block")).drop("_block")
    if not blocks:
        x = x.withColumn("_best", best)
    x = x.select(*texts.columns, (-F.col("_best.negated_id")).alias("kb_id"),
                 F.col("_best.similarity").alias("similarity"))
    x = x.join(knowledge_base.select("kb_id", "answer"), "kb_id", "left")
    empty = F.col("message").isNull() | (F.col("message") == "")
    close = F.col("similarity") >= least_similarity
    has_answer = F.coalesce(F.col("answer") != "", F.lit(False))
    outcome = (F.when(empty, "empty_message")
               .when(close & has_answer, "answered").otherwise("fallback"))
    reply = (F.when(outcome == "answered", F.col("answer"))
             .when(outcome == "empty_message", EMPTY_REPLY).otherwise(FALLBACK_REPLY))
    return x.select(*texts.columns, outcome.alias("outcome"),
                    F.when(~empty, F.col("kb_id")).alias("kb_id"),
                    F.when(~empty, F.col("similarity")).alias("similarity"), reply.alias("reply"))
