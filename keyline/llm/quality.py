"""Text statistics, and a decision list of threshold rules learned from labelled texts.

Rules are grown one condition at a time, each the threshold that best tells bad texts from good
ones among those still covered. A second share of the labelled texts prunes every rule and
decides whether it is kept; texts that it covers are then set aside and the next rule is grown.
The result is an ordered Spark CASE expression that a reader can check.

All counting happens in Spark, over all labelled texts: one small table of counts per feature
and bin comes back for each condition.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.storage import stored

BLANKS = r"[\x20\x09-\x0D]+"

# Shares and means that rules may compare with a threshold.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "n_words": "CAST(n_words AS double)",
}


@dataclass(frozen=True)
class Condition:
    """A feature at least (or less than) a threshold."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.above else value < self.threshold


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once in ``words``.

    Windows are sorted by their hash, so equal ones are neighbours; the places of those that
    have an equal neighbour are sorted again and their lengths added without overlap.
    """
    windows = F.array_sort(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                           i.alias("at"))))

    def count(windows: Column) -> Column:
        hashed = lambda i: F.get(windows, i)["h"]
        twice = F.filter(windows, lambda w, i: F.coalesce(w["h"] == hashed(i + 1), F.lit(False))
                         | F.coalesce((i > 0) & (w["h"] == hashed(F.greatest(i - 1, F.lit(0)))), F.lit(False)))
        first = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(F.sort_array(F.transform(twice, lambda w: w["at"])), first, lambda s, at: F.struct(
            (at + 3).alias("end"), (s["n"] + at + 3 - F.greatest(at, s["end"])).alias("n")), lambda s: s["n"])

    # The one-element array makes Spark sort the windows once and not at every use.
    return F.when(F.size(words) < 4, 0).otherwise(F.get(F.transform(F.array(windows), count), 0))


def text_statistics(documents: DataFrame, *, text_column: str = "text") -> DataFrame:
    """``documents`` with counts over the whole text; null texts have none of anything."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    only = lambda kept: F.length(F.regexp_replace(text, kept, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = (documents.withColumn("_words", F.filter(F.split(text, BLANKS), lambda w: w != ""))
             .withColumn("_lines", lines))
    return split.withColumns({
        "n_words": F.size("_words"),
        "word_chars": F.aggregate("_words", F.lit(0), lambda n, w: n + F.length(w)),
        "n_symbols": only(r"[^#*$%&|<>]+"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_upper": only(r"[^\p{Lu}]+"),
        "n_marks": only(r"[^!?]+"),
    }).drop("_words", "_lines")


def bin_counts(labelled: DataFrame) -> dict[str, list[tuple[int, int, int]]]:
    """Per feature, sorted ``(bin, bad, good)`` counts."""
    names = ", ".join(f"'{f}', `_{f}`" for f in FEATURES)
    rows = (labelled.selectExpr("bad", f"stack({len(FEATURES)}, {names}) AS (feature, bin)")
            .groupBy("feature", "bin").agg(F.sum("bad"), F.sum(1 - F.col("bad"))).collect())
    found: dict[str, list] = {f: [] for f in FEATURES}
    for feature, bin_, bad, good in rows:
        found[feature].append((bin_, bad, good))
    return {f: sorted(v) for f, v in found.items()}


def best_condition(counts: dict[str, list[tuple[int, int, int]]]) -> tuple[float, str, bool, int] | None:
    """``(gain, feature, above, bin)`` with the largest information gain on bad texts."""
    best = None
    for feature, bins in counts.items():
        all_bad, all_good = sum(b for _, b, _ in bins), sum(g for *_, g in bins)
        if not all_bad:
            continue
        before, bad, good = log2(all_bad / (all_bad + all_good)), 0, 0
        for (_, b, g), (next_bin, *_) in zip(bins, bins[1:]):
            bad, good = bad + b, good + g
            for above, p, n in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                gain = p * (log2(p / (p + n)) - before) if p else 0.0
                if gain > 0 and (best is None or gain > best[0]):
                    best = (gain, feature, above, next_bin)
    return best


def learn_rules(labelled: DataFrame, *, bins: int = 64, most_rules: int = 8, most_conditions: int = 3,
                precision: float = 0.9, least_texts: int = 5, id_column: str = "doc_id") -> list[list[Condition]]:
    """Ordered rules for bad texts, from the statistics of labelled ones and ``quality`` (0 bad).

    A rule is kept if at least ``precision`` of the pruning texts that it covers, and at least
    ``least_texts`` of them, are bad. Rows with a null label are left out.
    """
    # A hash of its id deals each text to a share, so reruns learn the same rules.
    grow = F.pmod(F.xxhash64(id_column), F.lit(100)) < 67
    valued = stored(labelled.filter("quality IN (0, 1)").select(
        (1 - F.col("quality")).alias("bad"), grow.alias("grow"),
        *(F.expr(e).alias(f) for f, e in FEATURES.items())), "labelled")
    steps = [i / bins for i in range(1, bins)]
    # Quantiles of the bad and of all texts, so that thresholds are fine where rules cut.
    cuts = {}
    for rows in (valued, valued.filter("bad = 1")):
        found = rows.agg(*(F.percentile_approx(f, steps, 1000).alias(f) for f in FEATURES)).first()
        for f in FEATURES:
            cuts[f] = sorted({*cuts.get(f, ()), *(found[f] or ())})
    if not any(cuts.values()):
        return []
    binned = valued.select("bad", "grow", *(
        F.expr(f"size(filter(array({','.join(f'{c!r}D' for c in cuts[f])}), c -> c <= `{f}`))").alias(f"_{f}")
        for f in FEATURES))
    left = binned = stored(binned, "binned")
    rules: list[list[Condition]] = []
    test = lambda c: F.col(f"_{c[1]}") >= c[3] if c[2] else F.col(f"_{c[1]}") < c[3]
    while len(rules) < most_rules:
        grown, covered = [], left.filter("grow")
        while len(grown) < most_conditions and (found := best_condition(bin_counts(covered))):
            grown.append(found)
            covered = covered.filter(test(found))
        if not grown:
            break
        # Prune: the shortest beginning of the rule that is as precise as any.
        held, sums = F.lit(True), []
        for condition in grown:
            held = held & test(condition)
            sums += [F.sum(F.when(held, F.col("bad"))), F.count_if(held)]
        seen = left.filter("NOT grow").agg(*sums).first()
        worth = [((seen[2 * i] or 0) / max(seen[2 * i + 1], 1), seen[2 * i] or 0) for i in range(len(grown))]
        length = max(range(len(grown)), key=lambda i: (round(worth[i][0], 2), worth[i][1])) + 1
        if worth[length - 1][0] < precision or worth[length - 1][1] < least_texts:
            break
        rules.append([Condition(f, above, cuts[f][bin_ - 1]) for _, f, above, bin_ in grown[:length]])
        covers = F.lit(True)
        for condition in grown[:length]:
            covers = covers & test(condition)
        left = left.filter(~covers)
    return rules


def decide(rules: list[list[Condition]]) -> Column:
    """False for texts that a rule covers, else true, as one CASE over the statistics."""
    decision = None
    for rule in rules:
        covers = rule[0].column()
        for condition in rule[1:]:
            covers = covers & condition.column()
        decision = (F if decision is None else decision).when(covers, F.lit(False))
    return F.lit(True) if decision is None else decision.otherwise(True)
