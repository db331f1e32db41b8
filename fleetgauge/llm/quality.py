"""Document quality filtering: threshold rules compiled into one projection of Spark built-ins."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import read_texts, text_or_empty
from fleetgauge.llm.expressions import bind_once, record, with_struct_fields

WORD = r"[^\x20\x09-\x0D]+"

# The most common stop words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für ist mit nicht sich und von zu
    au dans de du en est et il la le les pour que qui sur un une
    con del el las lo los no para por se una y
    """.split())

# Counts computed by matching a regex against the full text.
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
}

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(
    dict.fromkeys(count for pair in RATIOS.values() for count in reversed(pair))
)


@dataclass(frozen=True)
class QualityRule:
    """The inclusive range allowed for one metric in ``COUNTS`` or ``RATIOS``."""

    measure: str
    least: float = 0
    most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(f"{self.measure!r} is none of {[*COUNTS, *RATIOS]}")

    def broken_by(self, counts: Column) -> Column:
        """Return whether the metric is out of range, or null if its denominator is zero."""
        if self.measure in RATIOS:
            value = F.try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        return ~value.between(self.least, self.most)


BASE_RULES = (
    QualityRule("n_words", least=50),
    QualityRule("repeat_word_share", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", least=2.5, most=15),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("capital_share", most=0.4),
    QualityRule("stop_word_share", least=0.02),
    QualityRule("dup_line_share", most=0.5),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("ellipsis_line_share", most=0.3),
)


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the ``entries`` with a duplicate ``key``. Their sort order must follow the key."""

    def filter_to_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return bind_once(F.sort_array(entries), filter_to_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is much faster than sorting strings, so each trigram's hash and position are
    first packed into one long. Only trigrams with the same hash are then compared as strings.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def build_trigram_struct(start: Column) -> Column:
        return record({"window": F.concat_ws(" ", *trigram_at(start)), "start": start})

    packed = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda start: F.shiftleft(F.hash(*trigram_at(start)).cast("long"), 32) + start,
    )
    candidates = F.transform(
        _entries_with_duplicate_keys(packed, lambda entry: F.shiftright(entry, 32)),
        lambda entry: build_trigram_struct(entry.bitwiseAND(2**32 - 1).cast("int")),
    )
    repeated = _entries_with_duplicate_keys(candidates, lambda entry: entry["window"])
    covered = F.transform(
        repeated, lambda entry: F.sequence(entry["start"], entry["start"] + 2)
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _compute_quality_counts(text: Column, stop_words: Collection[str]) -> Column:
    """Return a struct with one field per metric in ``COUNTS``."""

    def count_if(elements: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(elements, predicate))

    def build_counts(words: Column, lines: Column) -> Column:
        stop_forms = sorted(
            {form for word in stop_words for form in (word, word.capitalize())}
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_stop_words": count_if(words, lambda word: word.isin(stop_forms)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_if(
                lines, lambda line: line.rlike(r"\A\s*[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": count_if(
                F.transform(lines, lambda line: F.rtrim(line, F.lit(" \t\r"))),
                lambda line: line.endswith("...") | line.endswith("…"),
            ),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in _PATTERNS.items()
            },
        }
        return record({name: counts[name].cast("long") for name in COUNTS})

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind_once(
        all_words,
        lambda words: bind_once(
            nonblank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def evaluate_quality(
    rules: Sequence[QualityRule] = RULES, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct with the text's ``COUNTS``, its ``failed_rules`` and a ``kept`` flag."""

    def evaluate_rules(counts: Column) -> Column:
        violations = [F.when(rule.broken_by(counts), rule.measure) for rule in rules]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return bind_once(
        _compute_quality_counts(text_or_empty(), stop_words), evaluate_rules
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` columns, ``failed_rules`` (as metric names) and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. Each row is evaluated
    independently on its full text, without a shuffle, so duplicate rows get identical results and
    empty input gives empty output. Null text is treated as empty: its counts are 0, and a ratio
    with a zero denominator fails no rule. Bounds are inclusive. Existing columns with the same
    names as the outputs are overwritten.
    """
    return with_struct_fields(docs, evaluate_quality(rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that ``apply_quality_rules`` would mark ``kept``, unchanged."""
    return docs.filter(evaluate_quality(rules, stop_words)["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents are suitable for training, with their counts and failed rules.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of other rules.
    """
    base_metrics = F.lit([rule.measure for rule in BASE_RULES])
    return apply_quality_rules(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_metrics).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )
