"""Quality rules: compare a text's make-up with that of ordinary prose.

Two histograms describe a text: its characters by class, and its most common
function words. Each is compared with a language reference by Jensen-Shannon
distance; a text far from either reference is rejected. Short texts, whose
histograms say little, and languages without a reference are left alone. The
base rules on length and repetition come first.

Everything is an expression over one row, so the table is read once and
nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resale_analytics.llm.shared import WORD_GAP, free_name, text_or_empty

#: Character classes, and their share of the characters in ordinary prose. All else is letters.
CLASSES = {
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ": 0.02,
    "0123456789": 0.005,
    ".,;:!?'\"-()": 0.025,
    "#*$%&|<>": 0.001,
}
SPACE_SHARE = 0.155

#: The most common words of each language, from the most common on.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from",
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als",
    "fr": "de la le et les des en un du une que pour est par dans qui avec pas sur au",
    "es": "de la que el en y los se las del un por con no su una para es al lo",
}
#: Up to where the distances of ordinary prose reach, from 50 words on. A text without common words is at 0.375.
FAR_WORDS = {"en": 0.335, "de": 0.33, "fr": 0.32, "es": 0.32}
#: Share of the words that the most common one has, and how fast shares fall with the rank.
TOP_SHARE, FALL = 0.058, 0.85

SYMBOLS = "#*$%&|<>"
GAP_CHARS = " \t\n\x0b\x0c\r"


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two distributions given as arrays."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _count_of(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _word_reference() -> list[float]:
    shares = [TOP_SHARE / rank**FALL for rank in range(1, 21)]
    return [*shares, 1 - sum(shares)]


def measure(docs: DataFrame, text: str, lang: str) -> tuple[DataFrame, str]:
    """``docs`` with one struct column of measures, and that column's name."""
    t, w, h, s, m = (free_name(n, docs.columns) for n in ("txt", "words", "windows", "ranked", "measures"))
    inner = F.btrim(F.col(t), F.lit(GAP_CHARS))
    df = docs.withColumn(t, text_or_empty(text))
    df = df.withColumn(w, F.when(inner != "", F.split(inner, WORD_GAP)).otherwise(F.array().cast("array<string>")))
    n = F.size(w)

    # A three-word window is known by its 64-bit hash.
    window = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    df = df.withColumn(h, F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), window)))
    repeats = F.size(F.array_distinct(h)) < F.size(h)
    df = df.withColumn(s, F.when(repeats, F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))))
    same = lambda x, i, step: F.coalesce(F.get(s, i + step)["x"] == x["x"], F.lit(False))
    found = F.filter(s, lambda x, i: same(x, i, F.lit(1)) | ((i > 0) & same(x, i, F.lit(-1))))
    starts = F.sort_array(F.transform(found, lambda x: x["i"]))
    # Each window adds the words that the one before it doesn't hold.
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])

    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    chars = F.length(F.array_join(w, ""))
    rest = F.translate(F.col(t), "abcdefghijklmnopqrstuvwxyz" + GAP_CHARS, "")
    common = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v.split())))])
    listed, r = free_name("listed", df.columns), free_name("rest", df.columns)
    df = df.withColumns({r: rest, listed: common[F.col(lang)]})
    hits, every = free_name("hits", df.columns), sorted({x for v in COMMON_WORDS.values() for x in v.split()})
    df = df.withColumn(hits, F.filter(w, lambda x: x.isin(every)))
    # The row number keeps later filters above the measures. Moved below, they would repeat them for each use.
    df = df.withColumn(m, F.struct(
        F.monotonically_increasing_id().alias("row"),
        n.cast("long").alias("n_words"), chars.cast("long").alias("word_chars"),
        _count_of(F.col(r), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.length(t).alias("length"), F.array(*[_count_of(F.col(r), c) for c in CLASSES]).alias("classes"),
        F.transform(listed, lambda x: F.size(hits) - F.size(F.array_remove(hits, x))).alias("common")))
    return df.select(*docs.columns, m), m


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", far_chars: float = 0.28,
                  far_words: dict[str, float] = FAR_WORDS, least_words: int = 50) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, char_distance,
    word_distance and kept to every row of ``docs``.

    Words are runs of characters other than space and tab to carriage return.
    n_repeat_words counts the words in three-word windows that occur twice or
    more in the text; n_dup_lines the lines with a word that equal an earlier
    line. The base rules reject texts below ``least_words`` words and those
    with more than half of their words in repeated windows. A text is then
    kept unless its distance from the reference is above ``far_chars`` or
    its language's limit in ``far_words``. word_distance is null, and has no say, where the language
    is null or has no reference; both are null in an empty text. A null text
    has no words. Input columns with the names of new ones are replaced.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "char_distance", "word_distance", "kept")
    kept = [c for c in docs.columns if c in (text, lang) or c.lower() not in added]
    df, m = measure(docs.select(*kept), text, lang)
    x = lambda name: F.col(m)[name]
    spaces, length = x("length") - x("word_chars"), x("length")
    counts = F.concat(x("classes"), F.array(spaces.cast("int")))
    counts = F.concat(counts, F.array((length - F.aggregate(counts, F.lit(0), lambda a, c: a + c)).cast("int")))
    shares = [*CLASSES.values(), SPACE_SHARE]
    by_class = F.when(length > 0, divergence(F.transform(counts, lambda c: c / length),
                                             F.array(*map(F.lit, [*shares, 1 - sum(shares)]))))
    words = F.concat(x("common"), F.array((x("n_words") - F.aggregate(
        x("common"), F.lit(0), lambda a, c: a + c)).cast("int")))
    by_word = F.when(x("n_words") > 0, divergence(F.transform(words, lambda c: c / x("n_words")),
                                                  F.array(*map(F.lit, _word_reference()))))
    limit = F.create_map(*[F.lit(v) for pair in far_words.items() for v in pair])[F.col(lang)]
    failed = (x("n_words") < least_words) | (100 * x("n_repeat_words") > 50 * x("n_words"))
    far = F.coalesce(F.col("char_distance") > far_chars, F.lit(False)) | F.coalesce(
        F.col("word_distance") > limit, F.lit(False))
    return (df.select(*kept, *[x(c).alias(c) for c in added[:5]], failed.alias("base_failed"),
                      by_class.alias("char_distance"), by_word.alias("word_distance"))
            .withColumn("kept", ~F.col("base_failed") & ~far))


def good_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    return judge_quality(docs, text, lang).where("kept").select(*docs.columns)
