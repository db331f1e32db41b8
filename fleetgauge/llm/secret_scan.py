"""Secret scanning: regexes for known formats, and character-level Markov models for other keys.

Training and scanning use only built-in Spark functions.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import read_texts, text_or_empty
from fleetgauge.llm.expressions import (
    int_array_literal,
    bind_once,
    record,
    exclusive_prefix_sums,
)

# Characters used in keys and identifiers. Symbol 0 is both the start state and any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_SYMBOLS = len(ALPHABET) + 1
_MILLIBITS = 1000
_SMOOTHING = 0.5
_PHRASES_PER_DOCUMENT = 20

# Weight of the uniform distribution mixed into the non-random model, so that a few transitions
# unseen in training (e.g. in a foreign word) do not dominate a token's score.
_FOREIGN_STEPS = 0.05


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule: reports each full match whose ``group`` is at least ``min_length`` long."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
_CANDIDATE_PATTERN = SecretPattern("random", r"[A-Za-z0-9+/_-]{16,}")


def _encode_symbols(token: Column) -> Column:
    return F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET))
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Stores log2(P(t | random) / P(t | non-random)) in millibits for each symbol transition t."""

    log_ratios: tuple[int, ...]

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio in bits per character; positive means likely random."""
        lookup_table = int_array_literal(self.log_ratios)

        def add_transition(acc: Column, symbol: Column) -> Column:
            total = acc["total"] + lookup_table[acc["last"] * _NUM_SYMBOLS + symbol]
            return record({"last": symbol, "total": total})

        initial = record({"last": F.lit(0), "total": F.lit(0).cast("long")})
        total = F.aggregate(_encode_symbols(token), initial, add_transition)["total"]
        return F.try_divide(total / _MILLIBITS, F.length(token))


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit one first-order Markov model to each class of ``samples`` (``sample``, ``is_random``).

    Only transition counts are collected to the driver, at most two per symbol pair. Rows with a
    null are ignored. If either class has no samples there is nothing to compare, so all scores
    are 0.
    """

    def to_transitions(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: record(
                {"last": F.zeroifnull(F.get(symbols, i - 1)), "next": symbol}
            ),
        )

    valid_samples = samples.filter(
        F.col("is_random").isNotNull() & (F.col("sample") != "")
    )
    transitions = valid_samples.select(
        "is_random",
        F.inline(bind_once(_encode_symbols(F.col("sample")), to_transitions)),
    )
    counts, totals = Counter(), Counter()
    for is_random, prev, curr, count in (
        transitions.groupBy(transitions.columns).count().collect()
    ):
        counts[is_random, prev, curr] = count
        totals[is_random, prev] += count
    if not (totals[True, 0] and totals[False, 0]):
        return RandomnessModel((0,) * _NUM_SYMBOLS**2)

    def estimate_prob(is_random: bool, prev: int, curr: int) -> float:
        smoothed_count = counts[is_random, prev, curr] + _SMOOTHING
        return smoothed_count / (totals[is_random, prev] + _SMOOTHING * _NUM_SYMBOLS)

    def log_ratio(transition: tuple[int, int]) -> int:
        p_nonrandom = (1 - _FOREIGN_STEPS) * estimate_prob(
            False, *transition
        ) + _FOREIGN_STEPS / _NUM_SYMBOLS
        return round(
            _MILLIBITS * math.log2(estimate_prob(True, *transition) / p_nonrandom)
        )

    return RandomnessModel(
        tuple(map(log_ratio, product(range(_NUM_SYMBOLS), repeat=2)))
    )


def _identifier_variants(phrase: Column) -> list[Column]:
    joined = {
        sep: F.replace(F.lower(phrase), F.lit(" "), F.lit(sep)) for sep in ("", *"_-/")
    }
    camel = F.replace(F.initcap(phrase), F.lit(" "))
    suffix = F.pmod(F.hash(phrase), F.lit(2100)).cast("string")
    return [
        *joined.values(),
        camel,
        F.upper(joined["_"]),
        F.concat_ws("_", joined["_"], suffix),
    ]


def _random_key_variants(phrase: Column) -> list[Column]:
    digest = F.sha1(phrase)
    base64 = F.left(F.base64(F.unhex(digest)), F.lit(26))
    alnum = F.translate(base64, "+/", "")
    url_safe = F.translate(base64, "+/", "-_")
    return [
        digest,
        F.upper(digest),
        base64,
        url_safe,
        alnum,
        F.upper(alnum),
        F.lower(alnum),
    ]


def generate_training_samples(docs: DataFrame, max_phrases: int = 20_000) -> DataFrame:
    """Generate synthetic training samples from an unlabeled corpus, in its own languages.

    Up to ``max_phrases`` three-word phrases are sampled by hash. Each yields non-random samples
    (the phrase in common identifier styles) and random ones (its digest in common key encodings).
    """
    hash_bucket = F.pmod(F.xxhash64("text"), F.lit(max(docs.count(), 1)))
    sampled_docs = docs.filter(
        hash_bucket < math.ceil(max_phrases / _PHRASES_PER_DOCUMENT)
    )
    matches = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[A-Za-z]++ [A-Za-z]++ [A-Za-z]++"), 0
    )
    phrases = sampled_docs.select(F.explode(matches).alias("phrase")).distinct()
    samples = [
        record({"sample": sample, "is_random": F.lit(is_random)})
        for is_random, variants_fn in (
            (False, _identifier_variants),
            (True, _random_key_variants),
        )
        for sample in variants_fn(F.col("phrase"))
    ]
    sampled_phrases = phrases.orderBy(F.xxhash64("phrase")).limit(max_phrases)
    return sampled_phrases.select(F.inline(F.array(*samples)))


def _find_matches(text: Column, pattern: SecretPattern, rank: int) -> Column:
    """Return a pattern's leftmost non-overlapping matches, as structs that sort by start and rank.

    No built-in function returns the offsets of all matches, so they are derived from the lengths
    of the matches and of the gaps left by splitting on the same regex.
    """

    def locate_matches(full_matches: Column) -> Column:
        gaps = F.split(text, pattern.regex)
        strides = F.zip_with(
            gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(exclusive_prefix_sums(strides), 2, F.size(full_matches))
        spans = F.zip_with(
            full_matches, ends, lambda match, end: F.array(end - F.length(match), end)
        )
        secrets = F.regexp_extract_all(text, F.lit(pattern.regex), pattern.group)
        return F.zip_with(
            secrets if pattern.group else full_matches, spans, build_match_struct
        )

    def build_match_struct(secret: Column, span: Column) -> Column:
        sort_fields = {"start": span[0], "rank": F.lit(rank), "end": span[1]}
        return record({**sort_fields, "kind": F.lit(pattern.kind), "secret": secret})

    matches = bind_once(
        F.regexp_extract_all(text, F.lit(pattern.regex), 0),
        lambda full_matches: F.when(
            F.size(full_matches) > 0, locate_matches(full_matches)
        ).otherwise(F.array()),
    )
    return F.filter(
        matches, lambda match: F.length(match["secret"]) >= pattern.min_length
    )


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_bits: float = 0.5
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) spans sorted by start.

    Offsets are in code points. The array holds the matches of ``PATTERNS`` and, with kind
    ``random``, each token of 16 or more characters that contains a letter and that ``model`` scores
    above ``min_bits``. Spans of different kinds may overlap; ties on start follow ``PATTERNS``
    order, with ``random`` last. An assignment's span runs from its keyword to the end of its value.

    Each row is scanned independently on its full text, without a shuffle, so duplicate rows get
    identical spans and empty input gives empty output. Null and empty texts have no spans. An
    existing ``secrets`` column is overwritten.
    """

    def looks_random(match: Column) -> Column:
        return match["secret"].rlike("[A-Za-z]") & (
            model.score(match["secret"]) > min_bits
        )

    text = text_or_empty()
    pattern_matches = [
        _find_matches(text, pattern, rank) for rank, pattern in enumerate(PATTERNS)
    ]
    random_matches = F.filter(
        _find_matches(text, _CANDIDATE_PATTERN, len(PATTERNS)), looks_random
    )
    spans = F.transform(
        F.sort_array(F.concat(*pattern_matches, random_matches)),
        lambda match: record({name: match[name] for name in ("kind", "start", "end")}),
    )
    return docs.withColumn("secrets", spans)


def document_secrets(
    spark: SparkSession, data_dir: str, *, max_phrases: int = 20_000
) -> DataFrame:
    """Locate passwords, access keys and other random strings in each document.

    ``spans`` lists them as ``kind:start:end``. The counts and ``base_sha256`` cover the fixed
    patterns only, so they stay comparable between runs with different models.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    docs = read_texts(spark, data_dir)
    model = train_randomness_model(generate_training_samples(docs, max_phrases))
    kinds = [pattern.kind for pattern in PATTERNS]
    return scan_secrets(docs, model).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
