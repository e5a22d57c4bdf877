"""Line-first cleaning of documents.

Each line is judged by itself: it must end like a sentence or hold enough
running text, and it must not be navigation, symbol noise or site boilerplate. Failing lines are
removed, and a document is rejected when too little of it is left. Before
that, a document fails outright when it has very few words or repeats itself.

Everything is built-in Spark expressions over one row, so the job is a
single scan without a shuffle, and its cost grows with the text alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookbook.llm.text import FILLED, SPACE, WHITE, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A document must keep at least this share of its word characters.
MIN_KEPT_PERCENT = 50
# A line without closing punctuation passes when it has this many words.
MIN_OPEN_WORDS = 8
# Symbols used in menus, tables and noise. A line fails with at least MIN_MARKS
# of them and fewer than CHARS_PER_MARK characters for each.
MIN_MARKS = 3
CHARS_PER_MARK = 25
# Stock phrases of web pages; only lines up to this length are looked at, as
# running text may well mention them.
MAX_BOILERPLATE_CHARS = 200

RUNNING_TEXT = rf"^{SPACE}*(?:{FILLED}+{SPACE}+){{{MIN_OPEN_WORDS - 1}}}{FILLED}"
# Scripts written without blanks between words: their running text is a long unbroken run of letters instead.
# The lengths are those of about MIN_OPEN_WORDS words.
UNSPACED_TEXT = (
    r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}、，]{16}"
    r"|[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]{30}"
)
# Marks that close a sentence, in Latin and other scripts, and quotes and brackets that may follow them.
SENTENCE_ENDS = list(".!?:;…" "。！？．｡：；" "।॥" "؟۔؛" "։" "።፧" "។៕" "။" "།" ")]\"'”’»" "」』）】》")
BOILERPLATE = (
    r"\b(?:accept all cookies|we use cookies|enable javascript|javascript is (?:disabled|required)|"
    r"all rights reserved|terms of (?:use|service)|privacy policy|click here to|sign up for our newsletter|"
    r"share (?:this )?on (?:facebook|twitter)|skip to (?:main )?content|back to top|lorem ipsum)"
)


def line_passes(line: Column, symbols_in_text: Column) -> Column:
    """Whether a line with words is text worth keeping."""
    marks = F.regexp_count(line, F.lit(SYMBOLS))
    # Most texts have next to no symbols, so their lines are not searched for them.
    noisy = (symbols_in_text >= MIN_MARKS) & (marks >= MIN_MARKS) & (F.length(line) < CHARS_PER_MARK * marks)
    boilerplate = (F.length(line) <= MAX_BOILERPLATE_CHARS) & F.lower(line).rlike(BOILERPLATE)
    closed = F.rtrim(line, F.lit(WHITE)).substr(-1, 1).isin(SENTENCE_ENDS)
    return (closed | line.rlike(RUNNING_TEXT) | line.rlike(UNSPACED_TEXT)) & ~noisy & ~boilerplate


def _window_hashes(words_of_text: Column) -> Column:
    """Hash of every run of five words."""
    runs = F.transform(
        words_of_text, lambda w, i: F.xxhash64(w, *[F.get(words_of_text, i + k) for k in range(1, WINDOW)])
    )
    return F.slice(runs, 1, F.greatest(F.size(words_of_text) - WINDOW + 1, F.lit(0)))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more; overlapping windows count a word once.

    Window hashes are sorted with their positions, so equal windows are
    neighbours and no window is compared with all others.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # The outer lambda binds the sorted array once; its elements look at their neighbours.
    twice = F.flatten(
        F.transform(
            F.array(placed),
            lambda rows: F.filter(
                rows, lambda w, i: (w["h"] == F.get(rows, i - 1)["h"]) | (w["h"] == F.get(rows, i + 1)["h"])
            ),
        )
    )
    starts = F.sort_array(F.transform(twice, lambda w: w["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, i: F.struct(
            (seen["n"] + i + WINDOW - F.greatest(i, seen["end"])).alias("n"), (i + WINDOW).alias("end")
        ),
        lambda seen: seen["n"],
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts, the cleaned text and the verdict to every row of ``docs``.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``clean_text`` (the
    lines that passed) and ``kept``. Input columns with these names are
    replaced. A null text counts as empty: it fails and is not kept. Repeated
    rows are judged alike, each by itself.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept"]
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), body.alias("_text"))
    split = source.withColumns(
        {
            "_words": words(F.col("_text")),
            "_lines": F.split("_text", "\n"),
            "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
        }
    )
    passed = F.filter("_lines", lambda line: ~line.rlike(FILLED) | line_passes(line, F.col("n_symbols")))
    listed = split.withColumns(
        {
            "_windows": _window_hashes(F.col("_words")),
            "_filled": F.filter("_lines", lambda line: line.rlike(FILLED)),
            "_passed": passed,
        }
    )
    counts = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_windows")).cast("long").alias("n_repeat_words"),
        F.array_join("_passed", "\n").alias("clean_text"),
        (F.size("_passed") == F.size("_lines")).alias("_whole"),
    )
    # Generated columns are worked out once; a caller's filter on them is not rewritten into all that is above.
    counted = listed.select("_row", F.inline(F.array(counts)))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    left = F.length("clean_text") - F.regexp_count("clean_text", F.lit(SPACE))
    enough = F.col("_whole") | (100 * left >= MIN_KEPT_PERCENT * F.col("word_chars"))
    judged = counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & enough)
    own = [F.col("_row")[c].alias(c) for c in docs.columns if c not in added]
    return judged.select(*own, *added)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return judge_documents(docs).drop("text", "clean_text")
