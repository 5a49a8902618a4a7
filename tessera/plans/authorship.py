"""Text features of labelled authorship texts: tokens, TF-IDF, vocabularies and vectors.

Every feature is a long (id, term, value) table or an array column built
from explode, joins and aggregates, so vocabularies and weights are
computed by the cluster rather than held in one process.  Word vectors are
averaged with MLlib's ``Summarizer`` as an ordinary grouped aggregate.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.noise import hashed_normals
from tessera.functions.text import STOP_WORDS, raw_pieces, whitespace_tokens, word_runs
from tessera.operators.ordering import global_row_number
from tessera.plans.comments import POLARITY
from tessera.session import scratch_dir
from tessera.sources.tables import read_table

CLASSES = ["ava", "bex", "cor"]


def texts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "authorship")


def authorship_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Raw pieces between non-word characters, and lower-cased words."""
    return texts(spark, base).select("id", raw_pieces("text").alias("raw_tokens"), word_runs("text").alias("words"))


def term_frequencies(docs: DataFrame, key: str, terms: Column) -> DataFrame:
    """(key, term, tf) from an array column of terms."""
    return docs.select(key, F.explode(terms).alias("term")).groupBy(key, "term").agg(
        F.count(F.lit(1)).alias("tf")
    )


def tfidf(docs: DataFrame, key: str, text: str, min_df: float = 0.01) -> DataFrame:
    """Sublinear TF-IDF over terms of two or more word characters, rows L2-normalised."""
    n_docs = docs.agg(F.count(F.lit(1)).alias("N"))
    tf = term_frequencies(docs, key, word_runs(text, min_len=2))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).crossJoin(F.broadcast(n_docs)).filter(
        F.col("df") >= F.col("N") * min_df
    )
    # At most 1 / min_df times the mean distinct terms per document survive
    # the df floor, so the kept-term table is small by construction and is
    # broadcast; a term present in every document then causes no skew.
    # Without a floor the table is saved, so Spark can split the rows of such a term.
    if min_df:
        df = F.broadcast(df)
    else:
        scratch_dir(docs.sparkSession)
        df = df.checkpoint()
    raw = tf.join(df, "term").withColumn(
        "raw", (1 + F.ln("tf")) * (1 + F.ln(F.col("N") / F.col("df")))
    )
    norms = raw.groupBy(key).agg(F.sqrt(F.sum(F.col("raw") ** 2)).alias("_norm"))
    return raw.join(norms, key).select(key, "term", (F.col("raw") / F.col("_norm")).alias("weight"))


def authorship_tfidf(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF weights of every text over terms found in at least 1% of texts."""
    return tfidf(texts(spark, base), "id", "text", 0.01)


_DUCK_TERMS = "regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{N}_]{2,}')"

AUTHORSHIP_TFIDF_SQL = f"""
WITH t AS (SELECT id, unnest({_DUCK_TERMS}) AS term FROM authorship),
tf AS (SELECT id, term, count(*) AS tf FROM t GROUP BY ALL),
n AS (SELECT count(*) AS N FROM authorship),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
r AS (SELECT id, term, (1 + ln(tf)) * (1 + ln(N / df)) AS raw FROM tf JOIN d USING (term), n WHERE df >= 0.01 * N)
SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM r
"""


def count_vectors(spark: SparkSession, base: str, min_df: int = 5, max_df: float = 0.5) -> DataFrame:
    """Bag-of-words counts with stop words removed and document-frequency bounds."""
    docs = texts(spark, base)
    n_docs = docs.agg(F.count(F.lit(1)).alias("N"))
    tf = term_frequencies(docs, "id", word_runs("text", min_len=2)).filter(~F.col("term").isin(*STOP_WORDS))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).crossJoin(F.broadcast(n_docs)).filter(
        (F.col("df") >= min_df) & (F.col("df") <= F.col("N") * max_df)
    )
    return tf.join(df.select("term"), "term").select("id", "term", F.col("tf").alias("count"))


COUNT_VECTORS_SQL = f"""
WITH t AS (SELECT id, unnest({_DUCK_TERMS}) AS term FROM authorship),
tf AS (SELECT id, term, count(*) AS count FROM t WHERE term NOT IN ({", ".join(f"'{w}'" for w in STOP_WORDS)}) GROUP BY ALL),
d AS (SELECT term FROM tf GROUP BY term HAVING count(*) >= 5 AND count(*) <= (SELECT count(*) FROM authorship) * 0.5)
SELECT id, term, count FROM tf WHERE term IN (SELECT term FROM d)
"""

# Characters replaced by a space before splitting into vocabulary tokens.
SPLIT_CHARS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'


def vocabulary_tokens(c: str) -> Column:
    cleaned = F.translate(F.lower(F.col(c)), SPLIT_CHARS, " " * len(SPLIT_CHARS))
    return F.filter(F.split(cleaned, " "), lambda x: x != "")


def vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """(term, term_id, count): ids from 1 by descending count, ties to the smaller term."""
    counts = docs.select(F.explode(vocabulary_tokens(text)).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("count")
    )
    ranked = global_row_number(counts, [F.col("count").desc(), F.col("term")], "term_id")
    return ranked.select("term", F.col("term_id").cast("int"), "count")


def vocabulary_index(spark: SparkSession, base: str) -> DataFrame:
    """Every token numbered from 1 by descending frequency; 0 is left for padding."""
    return vocabulary(texts(spark, base))


_DUCK_VOCAB_TOKENS = (
    "list_filter(string_split(translate(lower(text), '!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~' || chr(9) || chr(10),"
    " repeat(' ', 34)), ' '), lambda x: x <> '')"
)

VOCABULARY_INDEX_SQL = f"""
WITH t AS (SELECT unnest({_DUCK_VOCAB_TOKENS}) AS term FROM authorship)
SELECT term, CAST(row_number() OVER (ORDER BY count(*) DESC, term) AS INTEGER) AS term_id, count(*) AS count
FROM t GROUP BY term
"""


def padded_sequences(spark: SparkSession, base: str, length: int = 70) -> DataFrame:
    """Fixed-length id sequences: the last ``length`` known words, zeros in front."""
    docs = texts(spark, base)
    vocab = vocabulary(docs.filter(F.col("author").isNotNull())).select("term", "term_id")
    toks = docs.select("id", F.posexplode(vocabulary_tokens("text")).alias("pos", "term"))
    ids = toks.join(vocab, "term").groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "term_id"))), lambda s: s["term_id"]).alias("ids")
    )
    seq = docs.select("id").join(ids, "id", "left").withColumn("ids", F.coalesce("ids", F.array().cast("array<int>")))
    n = F.size("ids")
    kept = F.when(n > length, F.slice("ids", n - length + 1, length)).otherwise(F.col("ids"))
    pad = F.array_repeat(F.lit(0), F.greatest(F.lit(length) - F.size(kept), F.lit(0)))
    return seq.select("id", F.concat(pad, kept).alias("seq"))


PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def style_columns(c: str) -> list[Column]:
    t = F.coalesce(F.col(c), F.lit(""))
    words = whitespace_tokens(t)
    chars = F.split(t, "")
    sentences = F.filter(F.split(t, r"[.!?]+"), lambda s: F.trim(s) != "")
    per_sentence = F.transform(sentences, lambda s: F.size(whitespace_tokens(s)))
    n_sent = F.size(sentences)
    mean = F.when(n_sent > 0, F.aggregate(per_sentence, F.lit(0), lambda a, x: a + x) / n_sent).otherwise(0.0)
    return [
        F.length(t).alias("n_chars"),
        F.size(words).alias("n_words"),
        F.size(F.array_distinct(words)).alias("n_unique_words"),
        F.size(F.array_distinct(F.filter(chars, lambda ch: F.lit(PUNCTUATION).contains(ch) & (ch != "")))).alias("n_punct"),
        F.size(F.array_distinct(F.filter(words, lambda w: w.isin(*STOP_WORDS)))).alias("n_stopwords"),
        mean.cast("double").alias("mean_sentence_words"),
    ]


def style_features(spark: SparkSession, base: str) -> DataFrame:
    """Characters, words, distinct words, punctuation marks, stop words and sentence length."""
    return texts(spark, base).select("id", *style_columns("text"))


POSITIVE = [w for w, v in POLARITY.items() if v > 0]
NEGATIVE = [w for w, v in POLARITY.items() if v < 0]


def opinion_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct positive and negative words per text, after deleting punctuation."""
    cleaned = F.regexp_replace(F.lower(F.col("text")), r"[^\p{L}\p{N}\s]", "")
    words = F.array_distinct(whitespace_tokens(cleaned))

    def count(lex):
        return F.coalesce(F.size(F.filter(words, lambda w: w.isin(*lex))), F.lit(0))

    return texts(spark, base).select(
        "id",
        F.when(F.col("text").isNull(), 0).otherwise(count(POSITIVE)).cast("int").alias("n_positive"),
        F.when(F.col("text").isNull(), 0).otherwise(count(NEGATIVE)).cast("int").alias("n_negative"),
    )


SUFFIXES = ["ing", "ed", "s"]


def strip_suffix(w: Column) -> Column:
    out = None
    for suf in SUFFIXES:
        cond = w.endswith(suf) & (F.length(w) - len(suf) >= 3)
        cut = F.substring(w, F.lit(1), F.length(w) - len(suf))
        out = F.when(cond, cut) if out is None else out.when(cond, cut)
    return out.otherwise(w)


def normalized_text(spark: SparkSession, base: str) -> DataFrame:
    """Words lower-cased, stop words dropped, one simple suffix stripped, rejoined."""
    words = F.filter(word_runs("text"), lambda w: ~w.isin(*STOP_WORDS))
    clean = F.array_join(F.transform(words, strip_suffix), " ")
    return texts(spark, base).select("id", F.when(F.col("text").isNotNull(), clean).alias("clean_text"))


def embeddings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "embeddings")


def embedding_table(vocab: DataFrame, emb: DataFrame) -> DataFrame:
    """(term, term_id, known, vector): the embedding row whose vec_id is the term id, else zeros."""
    first = emb.filter(F.col("embedding").isNotNull()).orderBy("vec_id").limit(1).select(
        F.size("embedding").alias("_d")
    )
    vecs = emb.filter(F.col("embedding").isNotNull()).crossJoin(F.broadcast(first)).filter(
        F.size("embedding") == F.col("_d")
    ).select(F.col("vec_id").alias("_vec_id"),
             F.transform("embedding", lambda x: x.cast("double")).alias("_vec"))
    out = vocab.select("term", "term_id").join(vecs, F.col("term_id").cast("bigint") == F.col("_vec_id"), "left").crossJoin(F.broadcast(first))
    return out.select(
        "term", "term_id", F.col("_vec").isNotNull().alias("known"),
        F.coalesce(F.col("_vec"), F.array_repeat(F.lit(0.0), F.col("_d"))).alias("vector"),
    )


def sequence_embedding_matrix(spark: SparkSession, base: str, deviation: float = 0.6, seed: int = 42) -> DataFrame:
    """Starting weights of a text network: the vector of every word id of the padded sequences.

    Words without a known vector get normal noise that depends on the word and
    the seed alone; id 0, the padding, gets zeros.
    """
    table = embedding_lookup(spark, base)
    noise = hashed_normals(F.col("term"), F.size("vector"), deviation, seed)
    words = table.select("term_id", "term", "known", F.when(F.col("known"), F.col("vector")).otherwise(noise).alias("vector"))
    padding = table.limit(1).select(
        F.lit(0).alias("term_id"), F.lit(None).cast("string").alias("term"), F.lit(False).alias("known"), F.transform("vector", lambda x: F.lit(0.0)).alias("vector")
    )
    return padding.unionByName(words)


def embedding_lookup(spark: SparkSession, base: str) -> DataFrame:
    """A vector per vocabulary word from the fixed vector table matched by rank; zeros when absent."""
    return embedding_table(vocabulary(texts(spark, base)), embeddings(spark, base))


def mean_vectors(rows: DataFrame, key: str, vec: str) -> DataFrame:
    """Element-wise mean and count of array vectors per key, as one grouped aggregate."""
    v = rows.select(key, array_to_vector(F.col(vec)).alias("_v"))
    return v.groupBy(key).agg(
        vector_to_array(Summarizer.mean(F.col("_v"))).alias("vector"), F.count(F.lit(1)).alias("n")
    )


def pooled_vectors(docs: DataFrame, table: DataFrame) -> DataFrame:
    known = table.filter("known").select("term", "vector")
    toks = docs.select("id", F.explode(vocabulary_tokens("text")).alias("term"))
    pooled = mean_vectors(toks.join(known, "term"), "id", "vector")
    return docs.select("id").join(pooled, "id", "left").select(
        "id", F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("n_known"), "vector"
    )


def pooled_text_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Mean of the known word vectors of each text's tokens; null when none is known."""
    docs = texts(spark, base)
    return pooled_vectors(docs, embedding_table(vocabulary(docs), embeddings(spark, base)))


def char_ngrams(w: Column, sizes=(3, 4, 5)) -> Column:
    padded = F.concat(F.lit("<"), w, F.lit(">"))
    n = F.length(padded)

    def grams_of(k: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1))), lambda i: F.substring(padded, i, k))

    per = [grams_of(k) for k in sizes]
    return F.array_distinct(F.filter(F.flatten(F.array(*per)), lambda g: F.length(g) >= 3))


def subword_table(table: DataFrame) -> DataFrame:
    grams = table.select("term", "known", "vector", F.explode(char_ngrams(F.col("term"))).alias("gram"))
    gram_vecs = mean_vectors(grams.filter("known").select("gram", "vector"), "gram", "vector").select(
        "gram", F.col("vector").alias("gvec")
    )
    per_word = grams.select("term", "gram").join(gram_vecs, "gram")
    word_vecs = mean_vectors(per_word.select("term", F.col("gvec").alias("vector")), "term", "vector")
    return table.select("term").join(word_vecs, "term", "left").select(
        "term", F.coalesce("n", F.lit(0)).cast("int").alias("n_grams"), "vector"
    )


def subword_vectors(spark: SparkSession, base: str) -> DataFrame:
    """A vector for every word, known or not, from its character n-grams."""
    return subword_table(embedding_table(vocabulary(texts(spark, base)), embeddings(spark, base)))


def authorship_prior_log_loss(spark: SparkSession, base: str) -> DataFrame:
    """Log loss of predicting the class shares for every labelled text."""
    lab = texts(spark, base).filter(F.col("author").isNotNull())
    shares = lab.groupBy("author").agg(F.count(F.lit(1)).alias("k"))
    tot = shares.agg(F.sum("k").alias("n"), F.count(F.lit(1)).cast("int").alias("n_classes"))
    return shares.crossJoin(tot).groupBy("n", "n_classes").agg(
        (-F.sum(F.col("k") * F.ln(F.col("k") / F.col("n"))) / F.first("n")).alias("log_loss")
    ).select(F.col("n").cast("long"), "n_classes", "log_loss")


AUTHORSHIP_PRIOR_LOG_LOSS_SQL = """
WITH s AS (SELECT author, count(*) AS k FROM authorship WHERE author IS NOT NULL GROUP BY 1),
t AS (SELECT sum(k) AS n, count(*)::INTEGER AS n_classes FROM s)
SELECT n::BIGINT AS n, n_classes, -sum(k * ln(k / n)) / n AS log_loss FROM s, t GROUP BY n, n_classes
"""

def tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per text and part-of-speech tag, the words whose most used tag it is.

    Words compare in lower case, and equal uses go to the smaller tag.  Words without a tag are not counted.
    """
    uses = read_table(spark, base, "word_tags").groupBy(F.lower("word").alias("term"), "tag").agg(F.sum("uses").alias("n"))
    best = uses.groupBy("term").agg(F.min(F.struct((-F.col("n")).alias("n"), "tag"))["tag"].alias("tag"))
    tf = term_frequencies(texts(spark, base), "id", word_runs("text"))
    return tf.join(best, "term").groupBy("id", "tag").agg(F.sum("tf").alias("n_words"))


def dictionary_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per text: words of the US and of the British spelling dictionary, and words outside the English word list.

    Words compare in lower case, and a repeated entry counts once.
    """
    docs = texts(spark, base)
    lists = read_table(spark, base, "dictionary_words").groupBy(F.lower("word").alias("term")).agg(
        *[F.bool_or(F.col("word_list") == name).alias(name) for name in ["us", "gb", "english"]]
    )
    tf = term_frequencies(docs, "id", word_runs("text")).join(lists, "term", "left")
    unlisted = ~F.coalesce("english", F.lit(False))
    counts = tf.groupBy("id").agg(
        *[F.sum(F.when(found, F.col("tf"))).alias(name)
          for name, found in [("n_us", F.col("us")), ("n_gb", F.col("gb")), ("n_unlisted", unlisted)]]
    )
    return docs.select("id").join(counts, "id", "left").na.fill(0, ["n_us", "n_gb", "n_unlisted"])


_STOP_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)
_DUCK_WORDS = "regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]+')"

AUTHORSHIP_TOKENS_SQL = f"""
SELECT id, string_split_regex(text, '[^\\p{{L}}\\p{{N}}_]') AS raw_tokens, {_DUCK_WORDS} AS words FROM authorship
"""

TAG_COUNTS_SQL = f"""
WITH u AS (SELECT lower(word) AS w, tag, sum(uses) AS n FROM word_tags GROUP BY ALL),
b AS (SELECT w, tag FROM u QUALIFY row_number() OVER (PARTITION BY w ORDER BY n DESC, tag) = 1)
SELECT id, tag, count(*) AS n_words FROM (SELECT id, unnest({_DUCK_WORDS}) AS w FROM authorship) JOIN b USING (w) GROUP BY ALL
"""

DICTIONARY_COUNTS_SQL = f"""
WITH t AS (SELECT id, unnest({_DUCK_WORDS}) AS w FROM authorship),
c AS (SELECT id, count(*) FILTER (w IN (SELECT lower(word) FROM dictionary_words WHERE word_list = 'us')) AS n_us,
      count(*) FILTER (w IN (SELECT lower(word) FROM dictionary_words WHERE word_list = 'gb')) AS n_gb,
      count(*) FILTER (w NOT IN (SELECT lower(word) FROM dictionary_words WHERE word_list = 'english')) AS n_unlisted
      FROM t GROUP BY id)
SELECT id, coalesce(n_us, 0) AS n_us, coalesce(n_gb, 0) AS n_gb, coalesce(n_unlisted, 0) AS n_unlisted
FROM authorship LEFT JOIN c USING (id)
"""

OPINION_WORD_COUNTS_SQL = f"""
WITH w AS (SELECT id, text, list_distinct(list_filter(string_split_regex(
  regexp_replace(lower(text), '[^\\p{{L}}\\p{{N}}\\s]', '', 'g'), '\\s+'), lambda x: x <> '')) AS w FROM authorship)
SELECT id,
  CASE WHEN text IS NULL THEN 0 ELSE len(list_filter(w, lambda x: x IN ({", ".join(f"'{x}'" for x in POSITIVE)}))) END::INTEGER AS n_positive,
  CASE WHEN text IS NULL THEN 0 ELSE len(list_filter(w, lambda x: x IN ({", ".join(f"'{x}'" for x in NEGATIVE)}))) END::INTEGER AS n_negative
FROM w
"""

NORMALIZED_TEXT_SQL = f"""
SELECT id, CASE WHEN text IS NOT NULL THEN array_to_string(list_transform(
  list_filter({_DUCK_WORDS}, lambda w: w NOT IN ({_STOP_SQL})),
  lambda w: CASE WHEN ends_with(w, 'ing') AND length(w) - 3 >= 3 THEN substr(w, 1, length(w) - 3)
                 WHEN ends_with(w, 'ed') AND length(w) - 2 >= 3 THEN substr(w, 1, length(w) - 2)
                 WHEN ends_with(w, 's') AND length(w) - 1 >= 3 THEN substr(w, 1, length(w) - 1)
                 ELSE w END), ' ') END AS clean_text
FROM authorship
"""

STYLE_FEATURES_SQL = f"""
WITH t AS (SELECT id, coalesce(text, '') AS t FROM authorship),
p AS (SELECT id, t, list_filter(string_split_regex(t, '\\s+'), lambda x: x <> '') AS w,
      list_filter(string_split_regex(t, '[.!?]+'), lambda s: trim(s) <> '') AS s FROM t)
SELECT id, length(t)::INTEGER AS n_chars, len(w)::INTEGER AS n_words, len(list_distinct(w))::INTEGER AS n_unique_words,
  len(list_distinct(list_filter(string_split(t, ''), lambda c: c <> '' AND contains('!"#$%&''()*+,-./:;<=>?@[\\]^_`{{|}}~', c))))::INTEGER AS n_punct,
  len(list_distinct(list_filter(w, lambda x: x IN ({_STOP_SQL}))))::INTEGER AS n_stopwords,
  CASE WHEN len(s) > 0 THEN list_sum(list_transform(s, lambda x: len(list_filter(string_split_regex(x, '\\s+'), lambda y: y <> ''))))::DOUBLE / len(s) ELSE 0.0 END AS mean_sentence_words
FROM p
"""

EMBEDDING_LOOKUP_SQL = f"""
WITH v AS ({VOCABULARY_INDEX_SQL}),
d AS (SELECT len(embedding) AS d FROM embeddings WHERE embedding IS NOT NULL ORDER BY vec_id LIMIT 1),
e AS (SELECT vec_id, list_transform(embedding, lambda x: x::DOUBLE) AS vec FROM embeddings, d
      WHERE embedding IS NOT NULL AND len(embedding) = d.d)
SELECT v.term, v.term_id, e.vec IS NOT NULL AS known,
       coalesce(e.vec, list_transform(range(d.d), lambda i: 0.0::DOUBLE)) AS vector
FROM v LEFT JOIN e ON e.vec_id = v.term_id, d
"""

PADDED_SEQUENCES_SQL = f"""
WITH v AS (SELECT term, row_number() OVER (ORDER BY count(*) DESC, term) AS term_id
           FROM (SELECT unnest({_DUCK_VOCAB_TOKENS}) AS term FROM authorship WHERE author IS NOT NULL) GROUP BY term),
t AS (SELECT id, unnest({_DUCK_VOCAB_TOKENS}) AS term, unnest(range(len({_DUCK_VOCAB_TOKENS}))) AS pos FROM authorship),
s AS (SELECT id, list(term_id::INTEGER ORDER BY pos) AS ids FROM t JOIN v USING (term) GROUP BY id),
a AS (SELECT authorship.id, coalesce(s.ids, []::INTEGER[]) AS ids FROM authorship LEFT JOIN s USING (id)),
k AS (SELECT id, CASE WHEN len(ids) > 70 THEN ids[len(ids) - 69:] ELSE ids END AS kept FROM a)
SELECT id, list_concat(list_transform(range(70 - len(kept)), lambda i: 0::INTEGER), kept) AS seq FROM k
"""
