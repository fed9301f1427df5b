"""Quality rules over whole texts, run as a short-circuit cascade.

A document is kept if it breaks no rule. Which rule is tried first does not
change that, only what it costs: each rule's cost and the share of documents
it rejects are measured on a sample, and rules run by rejections per cost.
"""

from __future__ import annotations

import math
import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circula.llm.words import SPACES, WORD, bind
from circula.session import shared_dir
from circula.sources.tables import table_path

WINDOW = 3
MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"

# The sample on which costs and rejections are measured: about so many rows from
# all over the table, of texts up to so many bytes, so that it takes some 64 MB at most.
SAMPLE_ROWS = 2_000
SAMPLE_TEXT_BYTES = 32 * 1024
TIMED_COPIES, TIMED_RUNS = 5, 3


def _without_spaces(text: Column) -> Column:
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of `WINDOW` words found twice or more in the text."""

    def covered(hashes: Column) -> Column:
        def starts(found: Column) -> Column:
            same = lambda x, i: F.get(found, i)["h"] == x["h"]
            return F.sort_array(F.transform(F.filter(found, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

        def total(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.get(at, i + 1) - x))  # the last has no next
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        found = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bind(bind(found, starts), total))

    def windows(h: Column) -> Column:
        joined = F.transform(h, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW))))
        return F.slice(joined, 1, F.greatest(F.lit(0), F.size(h) - WINDOW + 1))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: bind(windows(h), covered))


def text_counts(text: Column, words: Column) -> dict[str, Column]:
    """The counts that the rules use, as longs. `words` are the words of `text`.

    `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (lines with a word that equal an earlier line) and `n_repeat_words`
    (words in windows of three words found more than once, first included).
    """
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(_without_spaces(text)),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))),
        "n_repeat_words": _repeat_words(words),
    }
    return {name: c.cast("long") for name, c in counts.items()}


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rules() -> dict[str, Column]:
    """What each rule rejects, on rows with the text and its counts."""
    lines = F.size(F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(WORD))))
    return {
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "word_length": (F.col("word_chars") > 15 * F.col("n_words")) | (F.col("word_chars") < 2 * F.col("n_words")),
        "repeated_lines": 2 * F.col("n_dup_lines") > lines,
        "exclamations": 10 * F.regexp_count("text", F.lit("!")) > F.col("n_words"),
        "capitals": 2 * (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))) > F.col("word_chars"),
    }


def cascade_order(sample: DataFrame, rejects: Mapping[str, Column]) -> list[str]:
    """Rule names by rejected rows per second of work on `sample`, the most first.

    The sample is judged several times over in one run, so that the work
    outweighs the start of a job, and the quickest of some runs counts. A run that tries
    no rule is taken off. Costs are compared in powers of two: rules that cost
    about the same are ordered by what they reject, and then by name.
    """
    often = sample.withColumn("_again", F.explode(F.sequence(F.lit(1), F.lit(TIMED_COPIES))))

    def timed(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = often.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, hits

    runs = {name: [timed(c) for _ in range(TIMED_RUNS)] for name, c in {"": F.col("n_words") < 0, **rejects}.items()}
    idle = min(runs.pop(""))[0]
    cost = {name: round(math.log2(max(min(r)[0] - idle, 1e-2))) for name, r in runs.items()}
    return sorted(rejects, key=lambda name: (-runs[name][0][1] / 2 ** cost[name], name))


def first_rejection(rejects: Mapping[str, Column], order: Sequence[str]) -> Column:
    """The first rule in `order` that rejects the row, or NULL; later rules are not evaluated."""
    chain = F
    for name in order:
        chain = chain.when(rejects[name], F.lit(name))
    return chain.otherwise(F.lit(None).cast("string"))


def judge(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Adds the counts, `base_failed`, `rejected_by` and `kept` to `docs(text, ...)`.

    Input columns come first, in the struct `row`, so no names clash. A NULL
    text has no words and fails the base rules, as every text under 50 words
    does. Equal texts get equal verdicts. The sample only orders the rules.
    """
    shared_dir(docs.sparkSession)
    counts = [c.alias(name) for name, c in text_counts(F.col("text"), F.col("words")).items()]
    words = F.array_remove(F.split("text", f"[{SPACES}]+"), "")
    texts = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rejects = rules()
    spread = texts.select("text").sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=7)
    sample = docs.sparkSession.createDataFrame(spread.where(F.octet_length("text") <= SAMPLE_TEXT_BYTES).collect(), "text string")
    sample = sample.withColumn("words", words).select("text", *counts).where(~base_failed()).checkpoint()  # the rest never meets the rules
    order = cascade_order(sample, rejects)
    counted = texts.withColumn("words", words).select("row", "text", *counts)
    failed = counted.withColumn("base_failed", base_failed())
    failed = failed.withColumn("rejected_by", F.when(F.col("base_failed"), F.lit("base")).otherwise(first_rejection(rejects, order)))
    return failed.withColumn("kept", F.col("rejected_by").isNull()).drop("text")


def judge_documents(spark: SparkSession, location: str) -> DataFrame:
    """The counts and the verdict for every document."""
    docs = spark.read.parquet(table_path(location, "documents")).select("doc_id", "text")
    return judge(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
