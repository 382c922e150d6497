"""Sampling a corpus to target shares of tokens.

Iterative proportional fitting: the tokens of each combination of source,
language and topic are scaled in turn until the sums over every key match its
targets.  A token budget then sets how much of that is drawn: a document is kept
with the chance that its combination needs, and a combination with fewer tokens
than it needs is kept whole.  All of it is DataFrame operations.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.session import work_dir

KEYS = ("source", "lang", "topic")
#: Targets are the corpus's own shares to this power: below 1, rare values gain.
EVENNESS = 0.9
TOLERANCE = 0.001
#: Rounds in one job, and jobs at most.
ROUNDS, JOBS = 4, 6
#: Without a given budget, as many tokens are kept as leave this share of the wanted ones missing.
MISSING = 0.02
#: Scales that one job tries, and jobs.
SCALES, SEARCHES = 24, 4


def topic_of(text: Column) -> Column:
    """Rough topic of a text from the kind of its content."""
    return (
        F.when(F.coalesce(text, F.lit("")) == "", "none")
        .when(text.contains("Licensed under"), "software")
        .when(text.contains(" | "), "tables")
        .when(text.contains("!! "), "promotion")
        .otherwise("prose")
    )


def token_estimate(text: Column) -> Column:
    """Words of a text, counted by its blanks."""
    return F.coalesce(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + F.when(text == "", 0).otherwise(1), F.lit(0)).cast("long")


def marked(value: Column) -> Column:
    """A key as text, null being a value of its own: no other text is shorter than the mark."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def wanted_share(key: str, weights: Mapping[str | None, float]) -> Column:
    """The weight given to each value of a key; values without one get none."""
    if not weights or min(weights.values()) < 0 or not sum(weights.values()):
        raise ValueError(f"the weights for {key} must not be negative, and one at least must be above zero")
    pairs = [F.lit(x) for value, weight in weights.items() for x in ("" if value is None else f"={value}", float(weight))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(key)), F.lit(0.0))


def fitted_cells(cells: DataFrame, evenness: float = EVENNESS, targets: Mapping[str, Mapping[str | None, float]] | None = None) -> DataFrame:
    """Add ``weight``, the tokens wanted of each cell, to a table of ``source, lang, topic, tokens``.

    Warns if the targets contradict each other, so that no weights meet them all.
    """
    spark = cells.sparkSession
    folder = work_dir(spark, "mixing")
    cells.write.parquet(f"{folder}/cells")
    cells = spark.read.schema(cells.schema).parquet(f"{folder}/cells")
    whole = cells.agg(F.sum("tokens")).first()[0] or 0
    for key in KEYS:
        target = cells.groupBy(key).agg((F.sum("tokens") / F.lit(max(1, whole))).alias("share"))
        raised = wanted_share(key, targets[key]) if targets and key in targets else F.pow("share", F.lit(evenness))
        total = target.agg(F.sum(raised)).first()[0]
        if total == 0:
            raise ValueError(f"no document has a {key} with a weight above zero")
        total = total or 1.0
        cells = cells.join(target.select(key, (raised / total * whole).alias(f"{key}_target")), key)
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for job in range(JOBS):
        for _ in range(ROUNDS):
            for key in KEYS:
                now = F.sum("weight").over(Window.partitionBy(key))
                cells = cells.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"{key}_target") / now).otherwise(0.0))
        cells.write.parquet(f"{folder}/{job}")
        cells = spark.read.schema(cells.schema).parquet(f"{folder}/{job}")
        off = [cells.groupBy(key).agg(F.abs(F.sum("weight") - F.first(f"{key}_target")).alias("off")).agg(F.sum("off")).first()[0] or 0.0 for key in KEYS[:2]]
        if max(off) <= TOLERANCE * whole:
            break
    else:
        warnings.warn(f"the targets cannot all be met: {max(off) / whole:.1%} of the tokens are off", stacklevel=2)
    return cells


def scale_for(fitted: DataFrame, token_budget: int | None = None) -> float:
    """The largest factor on ``weight`` whose draw stays in the budget or, without one, lacks at most ``MISSING`` of its tokens."""
    rate = F.col("weight") / F.col("tokens")
    least, most, wanted = fitted.where("weight > 0").agg(F.min(rate), F.max(rate), F.sum("weight")).first()
    if not wanted:
        return 1.0
    low, high = 1 / most, 1 / least
    if token_budget is not None and token_budget <= low * wanted:
        return token_budget / wanted
    for _ in range(SEARCHES):
        scales = [low * (high / low) ** (k / SCALES) for k in range(SCALES + 1)]
        drawn = fitted.agg(*(F.sum(F.least(F.col("tokens").cast("double"), F.col("weight") * s)).alias(f"s{k}") for k, s in enumerate(scales))).first()
        fits = [k for k, s in enumerate(scales) if (drawn[k] >= (1 - MISSING) * s * wanted if token_budget is None else drawn[k] <= token_budget)]
        last = max(fits, default=0)
        if last == SCALES:
            return scales[last]
        low, high = scales[last], scales[last + 1]
    return low


def sample_to_targets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", topic: Column | None = None, evenness: float = EVENNESS, seed: int = 7, token_budget: int | None = None, targets: Mapping[str, Mapping[str | None, float]] | None = None) -> DataFrame:
    """Keep documents so that tokens match targets for source, language and topic.

    Returns the kept rows with all their columns, and ``topic``, ``n_tokens``,
    ``probability`` and ``shortfall``, which replace columns of those names.  The
    targets are the corpus's own shares raised to ``evenness``, or the weights in
    ``targets``, for example ``{"lang": {"en": 3, "de": 1}}``; values that it does
    not name are then left out, and None stands for null.  About
    ``token_budget`` tokens are kept; without one, as many as leave 2% of the
    wanted tokens missing.  ``shortfall`` is the share of its target that a
    combination lacks although all its documents are kept.  A null source or language is a
    value of its own.  The choice follows from the id, so it repeats.  Rows with
    equal ids stay or go together; a row without tokens is kept.
    """
    rows = documents.withColumn("topic", topic if topic is not None else topic_of(F.col(text_column))).withColumn("n_tokens", token_estimate(F.col(text_column)))
    if unknown := set(targets or ()) - set(KEYS):
        raise ValueError(f"no targets are possible for {sorted(unknown)}, only for {KEYS}")
    keys = [marked(F.col(k)).alias(k) for k in KEYS]
    cells = rows.select(*keys, "n_tokens").groupBy(*KEYS).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
    fitted = fitted_cells(cells, evenness, targets)
    rate = F.col("weight") * scale_for(fitted, token_budget) / F.col("tokens")
    cell = "_" + max(rows.columns, key=len)
    chance = fitted.select(F.struct(*KEYS).alias(cell), F.least(rate, F.lit(1.0)).alias("probability"), F.when(rate > 1, 1 - 1 / rate).otherwise(0.0).alias("shortfall"))
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    joined = rows.drop("probability", "shortfall").withColumn(cell, F.struct(*keys)).join(chance, cell, "left").drop(cell)
    return joined.withColumn("probability", F.coalesce("probability", F.lit(1.0))).withColumn("shortfall", F.coalesce("shortfall", F.lit(0.0))).where(draw < F.col("probability"))
