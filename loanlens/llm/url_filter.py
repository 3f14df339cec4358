"""URL filter: listed rules first, then two character models of URLs.

URLs that a rule allows and URLs that a rule blocks each teach a Markov model
of variable order: a symbol's probability after two symbols leans on its
probability after one, and that on its overall share, the more so the rarer
the context. A URL that no rule covers is allowed if its mean log-likelihood
difference reaches a threshold calibrated on rule-covered URLs that the models
have not seen. Symbols come from a fixed alphabet, so the model has at most
``len(ALPHABET) ** 3`` rows however many URLs there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.session import checkpointed

ALPHABET = "abcdefghijklmnopqrstuvwxyz0./_%~-?^$"
SMOOTHING = 4.0
CALIBRATION_FOLDS = 5
STEPS = 50


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts like its own."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def symbols(url: Column) -> Column:
    """The whole URL in the model's alphabet, with two start marks and an end mark."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "[0-9]", "0")
    return F.concat(F.lit("^^"), F.regexp_replace(plain, r"[^a-z0./_%~-]", "?"), F.lit("$"))


def log_ratios(grams: DataFrame) -> DataFrame:
    """Log-likelihood difference of every three-symbol sequence.

    ``grams`` has ``gram``, ``allowed`` and ``blocked`` counts; sequences seen
    only in unlabelled URLs have zero counts and get smoothed values.
    """
    counts = grams.select("gram", F.substring("gram", 1, 2).alias("two"), F.substring("gram", 2, 1).alias("one"), F.substring("gram", 3, 1).alias("next"), "allowed", "blocked")

    def totals(*key: str) -> DataFrame:
        name = "_".join(key)
        return counts.groupBy(*key).agg(F.sum("allowed").alias(f"allowed_{name}"), F.sum("blocked").alias(f"blocked_{name}"))

    joined = counts
    for key in (("two",), ("one", "next"), ("one",), ("next",)):
        joined = joined.join(F.broadcast(totals(*key)), list(key))
    overall = counts.agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).first()

    def likelihood(side: str) -> Column:
        plain = (F.col(f"{side}_next") + 0.5) / ((overall[side] or 0) + 0.5 * len(ALPHABET))
        after_one = (F.col(f"{side}_one_next") + SMOOTHING * plain) / (F.col(f"{side}_one") + SMOOTHING)
        return (F.col(side) + SMOOTHING * after_one) / (F.col(f"{side}_two") + SMOOTHING)

    return joined.select("gram", (F.log(likelihood("allowed")) - F.log(likelihood("blocked"))).alias("ratio"))


def calibrated(scores: DataFrame) -> float:
    """The score that best separates allowed from blocked URLs, 0 if one kind is missing.

    ``scores`` has ``score`` and ``allowed``. Scores are counted in steps of
    1/50 between -10 and 10, so the search sees a table of fixed size.
    """
    step = F.floor(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col("score"))) * STEPS)
    table = (
        scores.groupBy(step.alias("step"))
        .agg(F.sum(F.col("allowed").cast("long")).alias("allowed"), F.sum((~F.col("allowed")).cast("long")).alias("blocked"))
        .orderBy("step")
        .collect()
    )
    allowed, blocked = sum(r.allowed for r in table), sum(r.blocked for r in table)
    best, chosen, below_allowed, below_blocked, last = 0.0, 0.0, 0, 0, None
    if allowed and blocked:
        for row in table:
            gain = below_blocked / blocked - below_allowed / allowed
            if gain > best:
                best, chosen = gain, (last + 1 + row.step) / 2 / STEPS
            below_allowed += row.allowed
            below_blocked += row.blocked
            last = row.step
    return chosen


def judged_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL.

    ``rules`` maps ``host/path-start`` to ``allow`` or ``block``. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    and ``score``, the mean log-likelihood difference per symbol. A null URL
    or one without ``://`` has an empty host and path and is judged by score,
    which takes in the whole URL, its query and fragment too.
    """
    url = F.col(url_col).cast("string")
    rows = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"), symbols(url).alias("text"))
    ruling = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else None
    rows = rows.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumns(
        {
            "ruling": ruling[F.col("rule")] if ruling is not None else F.lit(None).cast("string"),
            "row": F.monotonically_increasing_id(),
        }
    )
    rows = rows.withColumn("teaches", F.col("rule").isNotNull() & (F.crc32("text") % CALIBRATION_FOLDS != 0))
    grams = rows.withColumn("gram", F.explode(F.transform(F.sequence(F.lit(1), F.length("text") - 2), lambda i: F.substring(F.col("text"), i, F.lit(3)))))

    def taught(side: str) -> Column:
        return F.sum(F.when(F.col("teaches") & (F.col("ruling") == side), 1).otherwise(0))

    model = log_ratios(checkpointed(grams.groupBy("gram").agg(taught("allow").alias("allowed"), taught("block").alias("blocked"))))
    kept = ["row", "page_id", "host", "path", "rule", "ruling", "teaches"]
    scores = checkpointed(
        grams.select(*kept, "gram").join(F.broadcast(model), "gram").groupBy(*kept).agg(F.round(F.avg("ratio"), 9).alias("score"))
    )
    threshold = calibrated(scores.where("rule is not null and not teaches").select("score", (F.col("ruling") == "allow").alias("allowed")))
    guessed = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scores.select("page_id", "host", "path", "rule", F.coalesce("ruling", guessed).alias("verdict"), "score")
