"""Mix sources to target weights with a token budget.

Documents hang on a tree of domains, languages and sources. The budget runs from the root
down by weight. A branch that cannot use its share, because its documents are used up after
``max_epochs`` readings, leaves the rest to its siblings; only what the whole branch
above cannot use goes further up. Each source then reads its documents in seeded
epochs, each in an order of its own, until its budget is spent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlens.llm.columns import row_key
from txnlens.llm.storage import checkpointed, stored
from txnlens.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"

#: Target weights by level and value; any other value of a level weighs 1.
WEIGHTS: dict[str, dict[str, float]] = {"domain": {"long": 2.0, "short": 1.0}, "lang": {"en": 3.0}}


def word_count(text: Column) -> Column:
    """Words between white space, the unit of the budget; 0 for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def text_form(text: Column, long_from: int = 5000) -> Column:
    """The domain of a text that names none: ``long`` from ``long_from`` characters on, else ``short``."""
    return F.when(F.char_length(text) >= long_from, "long").otherwise("short")


def shared_out(children: DataFrame, parent: list[str]) -> DataFrame:
    """``children`` (``weight``, ``most``) with ``share``, their part of the ``budget`` of their parent.

    Shares follow the weights, but none exceeds ``most``. Children are taken by how soon they fill up: one is full
    if the budget left by those before it, shared by weight, is more than it can use.
    """
    fullness = F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(F.lit(float("inf")))
    ranked = children.withColumn("fullness", fullness)
    siblings = Window.partitionBy(*parent)
    before = siblings.orderBy("fullness", *(c for c in LEVELS if c in children.columns)).rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(F.lit(0.0), F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
    weight_left = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = ranked.withColumn("rate", F.when(F.col("weight") > 0, left / weight_left).otherwise(0.0))
    # The first child that is not full sets the rate for all from there on; later rates can only be lower.
    rate = F.coalesce(F.max(F.when(F.col("fullness") > F.col("rate"), F.col("rate"))).over(siblings), F.lit(0.0))
    return ranked.withColumn("share", F.when(F.col("fullness") <= F.col("rate"), F.col("most")).otherwise(F.least("most", rate * F.col("weight")))).drop("fullness", "rate")


def source_budgets(leaves: DataFrame, budget: float | None, weights: Mapping[str, Mapping[str, float]], max_epochs: int) -> DataFrame:
    """``leaves`` (the levels and their ``tokens``) with ``share``, the tokens that each source is to give.

    Without ``budget``, the mixture is as large as all documents together.
    """
    total = leaves.agg(F.sum("tokens").cast("double").alias("all"))
    parents = total.select((F.lit(float(budget)) if budget is not None else F.coalesce("all", F.lit(0.0))).alias("share"), F.lit(0).alias("root"))
    above = ["root"]
    for i, level in enumerate(LEVELS):
        names = list(LEVELS[: i + 1])
        given = weights.get(level, {})
        weight = F.coalesce(F.create_map(*(F.lit(x) for pair in given.items() for x in pair))[F.col(level)], F.lit(1.0)) if given else F.lit(1.0)
        children = leaves.withColumn("root", F.lit(0)).groupBy("root", *names).agg((F.sum("tokens") * max_epochs).cast("double").alias("most"))
        children = children.withColumn("weight", weight.cast("double")).join(parents.withColumnRenamed("share", "budget"), above)
        parents = shared_out(children, above).select("root", *names, "share")
        above = ["root", *names]
    return leaves.join(parents.drop("root"), list(LEVELS))


def mix_sources(docs: DataFrame, budget: float | None = None, weights: Mapping[str, Mapping[str, float]] = WEIGHTS, max_epochs: int = 4, seed: int = 17, steps: int = 4096) -> DataFrame:
    """How many times the mixture reads each document.

    ``docs`` has ``doc_id``, ``text`` and the columns ``domain``, ``lang`` and ``source``; a null one is ``unknown``.
    Columns: ``doc_id``, ``row`` (see ``row_key``), the levels, ``n_tokens``, ``epochs``, the number of full readings, and
    ``part``, the first tokens to read once more where the budget ends inside the document. Both are 0 for documents
    that are left out. A source reads all its documents as often as its budget allows, then the
    beginning of one more epoch. Rows equal in id and text are read equally often, and the
    tokens of each count. Documents without words cost nothing and are read in the full epochs only.

    ``steps`` cuts each epoch into parts by the hash that orders it: whole parts are taken by their sums, and
    only the part where the budget ends is sorted.
    """
    levels = [F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) for c in LEVELS]
    # Narrow rows, written once: texts are read and counted a single time.
    counted = checkpointed(docs.select("doc_id", row_key().alias("row"), *levels, word_count(F.col("text")).alias("n_tokens")))
    leaves = counted.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"))
    plan = source_budgets(leaves, budget, weights, max_epochs)
    full = F.when(F.col("tokens") > 0, F.least(F.lit(max_epochs), F.floor(F.col("share") / F.col("tokens") + 1e-9))).otherwise(1).cast("int")
    plan = plan.select(*LEVELS, full.alias("full"), F.greatest(F.lit(0.0), F.col("share") - full * F.col("tokens")).alias("rest"))
    # One row per source. Written first, so that Spark knows how small it is and need not gather a source's documents in one task.
    plan = stored(plan, "source-plan")

    order = F.xxhash64(F.lit(seed), F.col("full") + 1, "row")
    dealt = counted.join(plan, list(LEVELS)).withColumn("order", order).withColumn("step", F.floor((F.col("order") / 2.0**64 + 0.5) * steps).cast("int"))
    sums = dealt.groupBy(*LEVELS, "rest", "step").agg(F.sum("n_tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("step"))
    ends = sums.withColumn("so_far", so_far).where("so_far > rest").groupBy(*LEVELS).agg(F.min(F.struct("step", (F.col("so_far") - F.col("tokens")).alias("before"))).alias("end"))
    ends = stored(ends, "source-ends")
    placed = dealt.join(ends, list(LEVELS), "left")
    whole = placed.where("n_tokens = 0 OR rest <= 0 OR end IS NULL OR step <> end.step")
    whole = whole.withColumn("extra", (F.col("n_tokens") > 0) & (F.col("rest") > 0) & (F.col("end").isNull() | (F.col("step") < F.col("end.step"))))
    last = placed.where("n_tokens > 0 AND rest > 0 AND step = end.step")
    inside = F.sum("n_tokens").over(Window.partitionBy(*LEVELS).orderBy("order", "doc_id"))
    last = last.withColumn("left", F.col("rest") - F.col("end.before") - inside + F.col("n_tokens"))
    last = last.withColumn("extra", F.col("left") >= F.col("n_tokens")).withColumn("part", F.when(~F.col("extra") & (F.col("left") > 0), F.floor("left")).otherwise(0))
    chosen = whole.withColumn("part", F.lit(0).cast("long")).unionByName(last.drop("left"))
    return chosen.select("doc_id", "row", *LEVELS, "n_tokens", (F.col("full") + F.col("extra").cast("int")).cast("long").alias("epochs"), "part")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often does a mixture as large as the corpus read each document, with sources at their target weights?

    The documents name no domain, so long and short texts are the domains.
    """
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs.withColumn("domain", text_form(F.col("text")))).drop("row")
