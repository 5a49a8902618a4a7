"""Quality rules that compare a document's histograms with those of its language.

Two histograms describe a text: which classes its characters belong to, and how
often it uses the most common words of its language. Ordinary prose is close to
the mean of its language in both; tables, symbol noise and word lists are not.
The distance is the Jensen-Shannon distance, 0 for equal and 1 for disjoint
histograms. A few plain counts reject very short and repetitive texts first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import SPACES, saved
from tessera.sources.tables import read_table

#: The most common words of each language.
COMMON_WORDS: dict[str, tuple[str, ...]] = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on", "not", "he"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una", "para", "es"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par", "pas", "au"),
}
#: Other ASCII punctuation falls under symbols, all other characters under letters.
_CLASSES = {"capitals": "[A-Z]", "digits": "[0-9]", "stops": r"[.,;:'\"?!()\-]"}
SYMBOLS = "[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def repeated_window_words(words: Column, width: int = 8) -> Column:
    """How many words lie in a run of ``width`` words that the array holds twice or more.

    Hashes of runs double in length until they cover ``width``, a power of two.
    Equal runs then stand side by side once sorted, each with its position.
    """
    runs, length = F.transform(words, lambda w: F.xxhash64(w)), 1
    while length < width:
        runs = let(runs, partial(_joined, length=length))
        length *= 2
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(_covered(r, width))).cast("long")


def _joined(runs: Column, length: int) -> Column:
    """Hashes of runs twice as long, each from two neighbouring runs of ``length``."""
    n = F.size(runs) - length
    return F.when(n > 0, F.zip_with(F.slice(runs, F.lit(1), n), F.slice(runs, F.lit(length + 1), n), lambda a, b: F.xxhash64(a, b))).otherwise(
        F.array().cast("array<bigint>")
    )


def _covered(runs: Column, width: int) -> Column:
    """Words under the runs whose hash occurs more than once."""
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(sorted_: Column) -> Column:
        def at(x: Column, k: Column) -> Column:
            same = F.coalesce(F.get(sorted_, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(sorted_, k + 1)["h"] == x["h"], F.lit(False))
            return F.when(same, x["i"])

        return F.sort_array(F.array_compact(F.transform(sorted_, at)))

    # Each repeated run adds the words since the last one began, its own width at most.
    return F.aggregate(
        let(placed, repeated), F.struct(F.lit(0).alias("words"), F.lit(-width).alias("last")),
        lambda acc, i: F.struct((acc["words"] + F.least(F.lit(width), i - acc["last"])).alias("words"), i.alias("last")),
        lambda acc: acc["words"],
    )


def text_counts(docs: DataFrame, id_col: str, text_col: str, common: Mapping[str, Sequence[str]]) -> DataFrame:
    """The plain counts and the two histograms of every text, without the text.

    ``language`` is the one whose common words the text uses most, the first of
    equals; null if it uses none.
    """
    names = sorted(common)
    body = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(F.col(id_col), body.alias("body"), F.filter(F.split(body, SPACES), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    listed = sorted({w for ws in common.values() for w in ws})
    usual = F.filter(F.transform("words", lambda w: F.lower(F.rtrim(w, F.lit(".,;:!?")))), lambda w: w.isin(listed))
    counted = words.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        (F.length("body") - F.length(F.array_join(F.regexp_extract_all("body", F.lit(f"({SPACES})"), 1), ""))).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        *[F.regexp_count("body", F.lit(p)).alias(k) for k, p in _CLASSES.items()],
        usual.alias("usual"),
    )
    found = F.array_max(F.array(*[
        F.struct(_number_in(F.col("usual"), common[k]).alias("n"), F.lit(-i).alias("order"), F.lit(k).alias("language"))
        for i, k in enumerate(names)
    ]))
    counted = counted.withColumn("found", found).withColumn("language", F.when(F.col("found.n") > 0, F.col("found.language")))
    own = F.coalesce(*[F.when(F.col("language") == k, F.array(*map(F.lit, common[k]))) for k in names])
    uses = F.transform(own, lambda w: F.size(F.filter("usual", lambda u: u == w)).cast("double"))
    return counted.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "language",
        F.array(*[F.col(c).cast("double") for c in ("n_symbols", *_CLASSES)], (F.col("word_chars") - F.col("n_symbols") - sum(F.col(c) for c in _CLASSES)).cast("double")).alias("characters"),
        F.concat(uses, F.array((F.col("n_words") - F.col("found.n")).cast("double"))).alias("word_uses"),
    )


def _number_in(words: Column, listed: Sequence[str]) -> Column:
    return F.size(F.filter(words, lambda w: w.isin(list(listed))))


def shares(counts: Column) -> Column:
    """The histogram scaled to a sum of one; zeros stay."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return let(total, lambda t: F.transform(counts, lambda x: F.when(t > 0, x / t).otherwise(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, to base two; null if one is null."""
    def half(x: Column, m: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)

    parts = F.zip_with(p, q, lambda x, y: half(x, (x + y) / 2) + half(y, (x + y) / 2))
    divergence = F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2
    return F.sqrt(F.when(divergence < 0, 0.0).otherwise(divergence))  # rounding can leave less than nothing


def _judged_counts(docs: DataFrame, id_col: str, text_col: str, common: Mapping[str, Sequence[str]], min_words: int, max_repeat_percent: int) -> DataFrame:
    """Counts and histograms of shares, saved, with the outcome of the base rules."""
    return saved(text_counts(docs, id_col, text_col, common), "text-counts").withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    ).withColumns({"characters": shares(F.col("characters")), "word_uses": shares(F.col("word_uses"))})


def _means(rows: DataFrame, common: Mapping[str, Sequence[str]]) -> DataFrame:
    sizes = {"characters": len(_CLASSES) + 2, "word_uses": max(map(len, common.values())) + 1}
    averages = [F.array_compact(F.array(*[F.avg(F.get(k, F.lit(i))) for i in range(n)])).alias(f"mean_{k}") for k, n in sizes.items()]
    return rows.where("not base_failed and language is not null").rollup("language").agg(*averages)


def language_references(
    docs: DataFrame, text_col: str = "text", common: Mapping[str, Sequence[str]] = COMMON_WORDS, min_words: int = 20, max_repeat_percent: int = 30
) -> DataFrame:
    """Mean histograms of each language, and of all languages in a row without one.

    All texts that pass the base rules and use a common word take part. Save the
    result, one row for each language, to judge further tables by the same
    measure. Tables without such a text give no rows.
    """
    return _means(_judged_counts(docs.select(F.lit(0).alias("id"), text_col), "id", text_col, common, min_words, max_repeat_percent), common)


def distribution_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", common: Mapping[str, Sequence[str]] = COMMON_WORDS,
    min_words: int = 20, max_repeat_percent: int = 30, least_judged: int = 50, limit: float = 0.25, allowance: float = 2.0,
    references: DataFrame | None = None,
) -> DataFrame:
    """Counts, distances and verdict of every document.

    ``base_failed`` marks texts of under ``min_words`` words, or with over
    ``max_repeat_percent`` percent of their words in repeated runs. The others
    are kept if their two distances from their language's mean add up to at most
    ``limit + allowance / sqrt(n_words)``: the fewer words, the more a histogram
    strays by chance. Under ``least_judged`` words it says too little, and the
    text is kept. The means come from ``references``, as ``language_references``
    returns them for the same ``common``; a text then gets the same verdict in
    every table. Without them, they are those of ``docs``. A longer text without
    any common word, or in a language without a mean, is compared by its
    characters alone with the mean of all languages, and kept if there is none.
    Null and empty texts have no words and fail.
    """
    rows = _judged_counts(docs, id_col, text_col, common, min_words, max_repeat_percent)
    references = _means(rows, common) if references is None else references
    means = references.where("language is not null")
    overall = references.where("language is null").select(F.col("mean_characters").alias("overall_characters"))
    # One row for each language, and one for all.
    judged = rows.join(F.broadcast(means), "language", "left").join(F.broadcast(overall), how="left").withColumns({
        "character_distance": jensen_shannon(F.col("characters"), F.coalesce("mean_characters", "overall_characters")),
        "word_distance": jensen_shannon(F.col("word_uses"), F.col("mean_word_uses")),
    })
    strayed = F.coalesce("character_distance", F.lit(0.0)) + F.coalesce("word_distance", F.lit(0.0))
    near = (F.col("n_words") < least_judged) | (strayed <= limit + allowance / F.sqrt("n_words"))
    return judged.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"), "language", "character_distance", "word_distance",
    )


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Judge every document."""
    return distribution_rules(read_table(spark, base, "documents"))
