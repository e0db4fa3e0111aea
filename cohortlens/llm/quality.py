"""Quality rules: clean each text line by line, then reject documents that lose too much.

Word statistics come from the text as a whole. Each line is then judged by rules about its
punctuation, about navigation (menus, link bars) and about boilerplate; failing lines are
removed, and a document that loses a large part of its words with them is rejected.

Everything is a column expression. The expensive arrays (words, hashes of five-word windows)
are made once per document in a projection of their own, and sorted as plain numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words.
SPACE = r"\x20\x09-\x0D"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A document is rejected if more than this share of its words stood in removed lines.
MAX_LOST = 0.5
#: A line where more than this share of the words hold one of SYMBOLS is not prose.
MAX_SYMBOL_WORDS = 0.5
SYMBOLS = "#*$%&|<>"
#: A line without closing punctuation needs this many words; shorter ones are headings or menu items.
MIN_OPEN_WORDS = 5
#: Menus and link bars: this many words between separators at least, few words in each.
MIN_SEPARATORS = 3
#: Phrases of page furniture. A short line fails if over a third of its words stand in them.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy", "enable javascript",
    "lorem ipsum", "privacy policy", "read more", "share this", "sign in", "sign up", "skip to content",
    "subscribe to our", "terms of service", "terms of use",
)
BOILERPLATE_MAX_WORDS = 12


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{SPACE}]+"))


def line_fails(line: Column, words: Column) -> Column:
    """Whether a line of so many words breaks a rule on punctuation, navigation or boilerplate."""
    symbol_words = F.regexp_count(line, F.lit(r"[#*$%&|<>]+"))
    separators = F.regexp_count(line, F.lit(r"[\x20\x09][|>»·•][\x20\x09]"))
    phrases = rf"(?i)\b(?:{'|'.join(BOILERPLATE)})\b[^{SPACE}]*"
    other_words = _word_count(F.regexp_replace(line, phrases, " "))
    ends = line.rlike(r"[.!?:;…。！？][\"'”’»)\]]*[\x20\x09-\x0D]*$")
    return (
        (line.rlike(r"[#*$%&|<>»·•]") & ((symbol_words > words * MAX_SYMBOL_WORDS) | ((separators >= MIN_SEPARATORS) & (separators * 4 > words))))
        | ((words < MIN_OPEN_WORDS) & ~ends)
        | ((words <= BOILERPLATE_MAX_WORDS) & line.rlike(phrases) & (other_words * 3 < words * 2))
    )


def _repeated_words() -> Column:
    """Words covered by five-word windows that occur twice or more, from ``windows`` and ``sorted``.

    ``sorted`` holds each window's hash with its place in the low bits, so equal windows stand
    side by side. The full hashes of neighbours are compared, not only the sorted bits.
    """
    return F.expr(
        f"""
        aggregate(
          array_sort(transform(
            filter(sorted, (x, j) ->
              (j > 0 and windows[int(x & (slots - 1))] = windows[int(sorted[j - 1] & (slots - 1))]) or
              (j < size(sorted) - 1 and windows[int(x & (slots - 1))] = windows[int(sorted[j + 1] & (slots - 1))])),
            x -> int(x & (slots - 1)))),
          named_struct('until', 0, 'covered', 0L),
          (a, i) -> named_struct('until', i + {WINDOW}, 'covered', a.covered + i + {WINDOW} - greatest(i, a.until)),
          a -> a.covered)
        """
    )


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its statistics, its cleaned text and the verdict.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier line) and n_repeat_words (words inside five-word windows that occur twice
    or more) describe the whole text. base_failed: under 10 words, or over 20 % repeated words.
    clean_text holds the lines that pass every rule, lost_words counts the words of the others;
    kept is false if base_failed or if the removed lines held more than half of the words.

    A null text counts as one without words: its counts are 0 and it isn't kept. An empty table
    gives an empty result. Rows with
    equal ids or texts are judged each for itself. Only the two named columns are read.
    """
    report = _judged(docs.select(F.struct(F.col(id_col).alias("id")).alias("row"), F.col(text_col).alias("text")))
    return report.select(F.col("row.id").alias(id_col), *(c for c in report.columns if c != "row"))


def clean_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``quality_report`` keeps, with the lines that fail taken out.

    All columns stay as they are but for the text.
    """
    report = _judged(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text_col).alias("text")))
    return report.where("kept").select(*((F.col("clean_text") if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def _judged(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of ``text``, next to ``row``, which is handed through."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "row",
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0)).alias("words"),
        F.transform(F.split(text, "\n"), lambda x: F.struct(x.alias("line"), _word_count(x).alias("words"))).alias("lines"),
    )
    rows = rows.select(
        "row", "text", "lines",
        F.size("words").cast("long").alias("n_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    steps = ", ".join(f"hashes[i + {k}]" for k in range(WINDOW))
    rows = rows.select(
        "row", "text", "lines", "n_words",
        F.expr(f"case when n_words < {WINDOW} then array() else transform(sequence(0, int(n_words) - {WINDOW}), i -> xxhash64({steps})) end").alias("windows"),
    )
    slots = F.pow(F.lit(2), F.ceil(F.log2(F.size("windows") + 2))).cast("long")
    rows = rows.select("*", slots.alias("slots"))
    rows = rows.select("*", F.sort_array(F.transform("windows", lambda w, i: w.bitwiseAND(-F.col("slots")).bitwiseOR(i.cast("long")))).alias("sorted"))
    rows = rows.select(
        "row", "text", "n_words",
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter("lines", lambda x: x["words"] > 0).alias("lines"),
        _repeated_words().alias("n_repeat_words"),
        F.filter("lines", lambda x: (x["words"] == 0) | ~line_fails(x["line"], x["words"])).alias("clean"),
    )
    kept_words = F.aggregate("clean", F.lit(0), lambda n, x: n + x["words"])
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.select("*", (F.col("n_words") - kept_words).alias("lost_words"), base_failed.alias("base_failed"))
    # Always true. Since it isn't deterministic, Spark computes the verdict before it filters by it;
    # else it would put all the steps above, many times over, into one condition on the scan.
    once = F.spark_partition_id() >= 0
    return rows.select(
        "row", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines.line"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("lost_words") <= MAX_LOST * F.col("n_words")) & once).alias("kept"),
        "lost_words",
        F.array_join("clean.line", "\n").alias("clean_text"),
    )
