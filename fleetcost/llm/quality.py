"""Quality of documents by weak supervision.

Each rule looks at one trait of a text and votes "good" (1), "bad" (0) or abstains (null). No rule
is trusted by itself: expectation-maximisation over all documents estimates how often each rule
votes either way on good and on bad documents, and every document gets the posterior probability
of being good given all its votes. The model needs only the number of documents per combination
of votes, of which there are at most 3 to the number of rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.columns import WORD, let, words
from fleetcost.sources.sinks import staged

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
MIN_PROBABILITY = 0.5
STEPS = 50  # of expectation-maximisation
SMOOTHING = 1.0  # pseudo-documents per vote, so that no estimate reaches 0 or 1

# Frequent function words of English, German, French and Spanish; running text holds several.
FUNCTION_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for", "with", "was",
                  "der", "die", "das", "und", "von", "zu", "den", "mit", "ist", "ein",
                  "le", "la", "les", "de", "des", "et", "un", "une", "que", "dans",
                  "el", "los", "las", "en", "por", "con", "para", "del", "se", "su"]


def repeated_window_words(ws: Column) -> Column:
    """How many of the words stand in a window of five words that the text holds more than once."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(ws) - WINDOW),
                         lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(WINDOW)]))

    def covered(hs: Column) -> Column:
        pairs = F.array_sort(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(pairs, lambda ps: F.filter(ps, lambda p, j: (
            F.coalesce(F.get(ps, j - 1)["h"] == p["h"], F.lit(False))
            | F.coalesce(F.get(ps, j + 1)["h"] == p["h"], F.lit(False)))))
        starts = F.array_sort(F.transform(twice, lambda p: p["i"]))
        # Each window adds the words up to the start of the next one, five at most.
        return let(starts, lambda at: F.aggregate(
            F.transform(at, lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - s, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    return F.when(F.size(ws) <= WINDOW, 0).otherwise(
        let(hashes, lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), 0).otherwise(covered(hs))))


def signals(text: Column) -> Column:
    """A struct of the traits that the rules look at; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    duplicates = let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))
    stop = F.array(*[F.lit(w) for w in FUNCTION_WORDS])
    return let(words(text), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        duplicates.cast("long").alias("n_dup_lines"),
        repeated_window_words(ws).cast("long").alias("n_repeat_words"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[!?]")).cast("long").alias("n_shouts"),
        F.size(F.array_intersect(ws, stop)).cast("long").alias("n_function_words")))


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, 0).when(good, 1).cast("tinyint")


def rules(s: Column) -> dict[str, Column]:
    """Votes by rule on a struct of ``signals``. The limits are shares of a text's words or letters."""
    n, chars = s["n_words"], s["word_chars"]
    long_enough = n >= 40
    return {
        "symbols": _vote(s["n_symbols"] * 10 > n, s["n_symbols"] * 50 < n),
        "repeats": _vote(s["n_repeat_words"] * 10 > n, s["n_repeat_words"] * 50 < n),
        "lines": _vote(s["n_dup_lines"] > 5, s["n_dup_lines"] == 0),
        "capitals": _vote(s["n_capitals"] * 10 > chars * 3, s["n_capitals"] * 10 < chars),
        "shouts": _vote(s["n_shouts"] * 10 > n, s["n_shouts"] * 50 < n),
        "word_length": _vote((chars < 3 * n) | (chars > 12 * n), (n > 0) & chars.between(4 * n, 10 * n)),
        "function_words": _vote(long_enough & (s["n_function_words"] < 2), s["n_function_words"] > 3),
    }


def _probability(votes: list, estimates: list[tuple[float, float]], prior: float, pick: Callable):
    """Posterior of "good"; ``pick(vote, if_good, if_bad)`` gives a vote's likelihood ratio."""
    odds = prior / (1 - prior)
    for vote, (on_good, on_bad) in zip(votes, estimates):
        odds = odds * pick(vote, on_good / on_bad, (1 - on_good) / (1 - on_bad))
    return odds / (1 + odds)


def fit_votes(counts: DataFrame, names: list[str]) -> tuple[Column, dict[str, tuple[float, float]]]:
    """Estimate each rule's behaviour from ``counts``: one row per combination of votes with ``n``.

    Returns the posterior probability of "good" as an expression over the vote columns, and for
    each rule how often it votes "good" on good and on bad documents. ``counts`` has at most 3 to the
    number of rules rows, so the arithmetic on them needs no Spark. The first guess calls a
    document good when no rule objects.
    """
    rows = [(r["n"], [r[name] for name in names]) for r in counts.collect()]
    good = []
    for _, votes in rows:
        cast = [v for v in votes if v is not None]
        good.append(0.5 if not cast else 0.95 if all(cast) else 0.25 * sum(cast) / len(cast))

    def rate(part: float, whole: float) -> float:
        return (part + SMOOTHING) / (whole + 2 * SMOOTHING)

    def number(vote: int | None, if_yes: float, if_no: float) -> float:
        return 1.0 if vote is None else if_yes if vote else if_no

    def column(vote: Column, if_yes: float, if_no: float) -> Column:
        return F.when(vote == 1, if_yes).when(vote == 0, if_no).otherwise(1.0)

    prior, estimates = 0.5, [(0.5, 0.5)] * len(names)
    for _ in range(STEPS):
        weights = [(n * g, n * (1 - g)) for (n, _), g in zip(rows, good)]
        prior = rate(sum(w[0] for w in weights), sum(n for n, _ in rows))
        estimates = [tuple(rate(sum(w[c] for w, (_, v) in zip(weights, rows) if v[r]),
                                sum(w[c] for w, (_, v) in zip(weights, rows) if v[r] is not None)) for c in (0, 1))
                     for r in range(len(names))]
        good = [_probability(votes, estimates, prior, number) for _, votes in rows]
    return _probability([F.col(r) for r in names], estimates, F.lit(prior), column), dict(zip(names, estimates))


def assess_quality(docs: DataFrame, keep_columns: list[str] | None = None) -> DataFrame:
    """Signals, base check, probability and verdict for every document.

    Returns ``keep_columns`` (default: ``doc_id``), the signals, ``base_failed`` (too few words or
    too much repetition), ``quality`` (posterior probability) and ``kept``. A null, empty or blank
    text has no words and fails the base check; repeated rows are judged alike; an empty table
    gives an empty result. A column of the input that has the name of a result column must not be kept.
    """
    kept_columns = [F.col(f"`{c}`") for c in (keep_columns or ["doc_id"])]
    measured = docs.select(*kept_columns, signals(F.col("text")).alias("_signals"))
    measured = staged(measured, "quality-signals")
    votes = rules(F.col("_signals"))
    counts = measured.groupBy(*[v.alias(r) for r, v in votes.items()]).agg(F.count(F.lit(1)).alias("n"))
    posterior, _ = fit_votes(counts, list(votes))
    n, repeated = F.col("_signals.n_words"), F.col("_signals.n_repeat_words")
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)
    return (measured.withColumns(votes).withColumn("quality", posterior)
            .select(*kept_columns, "_signals.*", failed.alias("base_failed"), "quality",
                    (~failed & (F.col("quality") >= MIN_PROBABILITY)).alias("kept")))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns. Texts are judged under two hashes of theirs, so that the
    measured signals, which have to be written, take little room."""
    own = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    judged = assess_quality(docs.select(own.alias("own"), "text"), ["own"])
    passed = staged(judged.where("kept").select(F.col("own").alias("_passed")).distinct(), "passed-texts")
    return docs.join(passed, own == F.col("_passed"), "left_semi")
