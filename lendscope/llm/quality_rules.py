"""Judge documents by a table of thresholds on simple text measures.

The table is compiled into plain column expressions that are worked out in one pass over the
texts: no user functions, no shuffle. Measures are ratios, so that they mean the same for short
and long texts. A word is a run of characters other than white space (U+0020, U+0009 to U+000D).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

# Frequent words of prose, by language.
STOP_WORDS = {
    "de": "auf das dem den der des die ein eine er es für ich im in ist mit nicht sich sie und von werden wird zu",
    "en": "a and are as at be but by for from have he in is it not of on or that the this to was with you",
    "es": "al como con de del el en es la las lo los más no para por que se su sus un una y",
    "fr": "au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une",
    "it": "che con del della di e gli i il in la le non per più si sono un una",
    "nl": "de dat een en het in is met niet op te van voor zijn",
    "pt": "ao com da do dos e em não na no o os para por que se um uma",
}


@dataclass(frozen=True)
class Rule:
    """A text fails if ``measure`` is below ``least`` or above ``most``; a missing bound is open."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeats_itself", "repeated_word_share", most=0.5),
    Rule("odd_word_length", "mean_word_length", least=2, most=15),
    Rule("many_symbols", "symbols_per_word", most=0.1),
    Rule("few_stop_words", "stop_word_share", least=0.02),
    Rule("mostly_capitals", "capital_share", most=0.5),
    Rule("mostly_lists", "bullet_line_share", most=0.9),
    Rule("mostly_cut_off", "ellipsis_line_share", most=0.3),
    Rule("repeated_lines", "repeated_line_share", most=0.5),
)


def _share(part: Column, whole: Column) -> Column:
    """A ratio, 0 where there is nothing to compare with."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def measure_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts and ratios that rules can use; columns of these names are replaced.

    A missing text counts as an empty one, for which everything is 0. ``n_repeat_words`` counts the words that
    lie in a window of three words found more than once in the text. Windows are compared by 64-bit hashes.
    """
    count = lambda array, keep: F.size(F.filter(array, keep))
    cut_off = lambda line: line.endswith("...") | line.endswith("…")
    from_second = lambda array: F.slice(array, 2, F.greatest(F.size(array), F.lit(1)))
    frequent = sorted({w for words in STOP_WORDS.values() for w in words.split()})
    text = F.coalesce(text_column, F.lit(""))
    stripped = F.btrim(text, F.lit(SPACES))
    # Each step uses columns of the one before, so that no array is worked out twice.
    steps = [
        {"_text": text, "_words": F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"[ \t-\r]+")),
         "_lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")},
        {"n_words": F.size("_words").cast("long"), "n_lines": F.size("_lines").cast("long"),
         "_windows": F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - WINDOW + 1, F.lit(0))), lambda w, i: F.xxhash64(
             w, *[F.get("_words", i + n) for n in range(1, WINDOW)]))},
        # Sorting brings equal windows together; texts without any need no sorting.
        {"_sorted": F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
            F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))},
        {"_places": F.sort_array(F.array_distinct(F.flatten(F.transform(
            F.filter(F.arrays_zip(F.col("_sorted").alias("a"), from_second("_sorted").alias("b")), lambda x: x["a"]["w"] == x["b"]["w"]),
            lambda x: F.array(x["a"]["i"], x["b"]["i"])))))},
        {"n_repeat_words": F.coalesce(F.aggregate(
            F.zip_with("_places", from_second("_places"), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long")),
         "word_chars": F.length(F.array_join("_words", "")).cast("long"),
         "n_symbols": F.regexp_count("_text", F.lit(f"[{SYMBOLS}]")).cast("long"),
         "n_capitals": F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long"),
         "n_stop_words": count("_words", lambda w: F.lower(w).isin(frequent)).cast("long"),
         "n_dup_lines": (F.col("n_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
         "n_bullet_lines": count("_lines", lambda line: line.rlike(r"^\s*[-*•‣▪●◦–]\s")).cast("long"),
         "n_ellipsis_lines": count("_lines", lambda line: cut_off(F.rtrim(line, F.lit(SPACES)))).cast("long")},
        {"mean_word_length": _share(F.col("word_chars"), F.col("n_words")),
         "symbols_per_word": _share(F.col("n_symbols"), F.col("n_words")),
         "stop_word_share": _share(F.col("n_stop_words"), F.col("n_words")),
         "repeated_word_share": _share(F.col("n_repeat_words"), F.col("n_words")),
         "capital_share": _share(F.col("n_capitals"), F.col("word_chars")),
         "repeated_line_share": _share(F.col("n_dup_lines"), F.col("n_lines")),
         "bullet_line_share": _share(F.col("n_bullet_lines"), F.col("n_lines")),
         "ellipsis_line_share": _share(F.col("n_ellipsis_lines"), F.col("n_lines"))},
    ]
    for step in steps:
        docs = docs.withColumns(step)
    return docs.drop("_text", "_words", "_lines", "_windows", "_sorted", "_places")


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``failed_rules``, the names of the rules that a text fails, in the table's order; empty for good texts."""
    def broken(rule: Rule) -> Column:
        value = F.col(rule.measure)
        low = value < rule.least if rule.least is not None else F.lit(False)
        return F.when(low | (value > rule.most if rule.most is not None else F.lit(False)), F.lit(rule.name))

    return measured.withColumn("failed_rules", F.array_compact(F.array(*map(broken, rules))))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure and judge all documents.

    ``base_failed`` tells texts that are too short or repeat themselves, ``kept`` those that fail no rule at all.
    """
    judged = judge(measure_texts(read_table(spark, source_dir, "documents").select("doc_id", "text")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         F.arrays_overlap("failed_rules", F.array(F.lit("too_short"), F.lit("repeats_itself"))).alias("base_failed"),
                         (F.size("failed_rules") == 0).alias("kept"), "failed_rules")
